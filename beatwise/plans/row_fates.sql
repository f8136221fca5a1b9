-- needs: typed_street, stored_outcome_entries
-- Every feed row is numbered within its crime; the first row of a reported crime is the merged one.
WITH fates AS (
  SELECT 'street' AS feed, source_file,
         CASE WHEN crime_id IS NULL THEN 'without_id'
              WHEN row_number() OVER (PARTITION BY crime_id ORDER BY
                month DESC NULLS LAST, districtName DESC NULLS LAST, crime_type DESC NULLS LAST,
                last_outcome DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
                lsoa_code DESC NULLS LAST, location DESC NULLS LAST, source_file DESC NULLS LAST) = 1 THEN 'merged'
              ELSE 'superseded' END AS fate
  FROM typed_street
  UNION ALL
  SELECT 'outcomes', source_file,
         CASE WHEN crime_id IS NULL THEN 'without_id'
              WHEN crime_id NOT IN (SELECT crime_id FROM typed_street WHERE crime_id IS NOT NULL) THEN 'orphaned'
              WHEN row_number() OVER (PARTITION BY crime_id ORDER BY month DESC NULLS LAST,
                outcome_type DESC NULLS LAST, source_file DESC) = 1 THEN 'merged'
              ELSE 'superseded' END
  FROM stored_outcome_entries
)
SELECT feed, source_file, count(*) AS rows, count(*) FILTER (fate = 'merged') AS merged,
       count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'orphaned') AS orphaned,
       count(*) FILTER (fate = 'without_id') AS without_id
FROM fates GROUP BY feed, source_file
