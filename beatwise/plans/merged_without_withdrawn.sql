-- needs: typed_street, stored_outcome_entries
-- The merge over all feed rows but those of one force's files of 2022.
SELECT s.crime_id AS crimeId, s.districtName, s.latitude, s.longitude, s.crime_type AS crimeType,
       CASE WHEN o.crime_id IS NOT NULL THEN o.outcome_type ELSE s.last_outcome END AS lastOutcome
FROM (SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY
               month DESC NULLS LAST, districtName DESC NULLS LAST, crime_type DESC NULLS LAST,
               last_outcome DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS pick
      FROM typed_street WHERE crime_id IS NOT NULL
        AND NOT regexp_matches(source_file, '(^|/)2022-\d\d-kestmoor-metropolitan-[^/]*$')) s
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY
                    month DESC NULLS LAST, outcome_type DESC NULLS LAST) AS pick
           FROM stored_outcome_entries WHERE crime_id IS NOT NULL
             AND NOT regexp_matches(source_file, '(^|/)2022-\d\d-kestmoor-metropolitan-[^/]*$')) o
  ON s.crime_id = o.crime_id AND o.pick = 1
WHERE s.pick = 1
