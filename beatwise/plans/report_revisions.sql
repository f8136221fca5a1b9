-- needs: typed_street, stored_outcome_entries, parsed_street_lines, parsed_outcome_lines
-- The merge is done anew for the stored feeds and after each month's lines; then neighbours are compared.
WITH arrivals AS (
  SELECT file_name, CAST(date_trunc('month', min(received_at)) AS DATE) AS month FROM feed_lines GROUP BY file_name
), points AS (
  SELECT month, row_number() OVER (ORDER BY month) AS k FROM (SELECT DISTINCT month FROM arrivals) m
  UNION ALL SELECT NULL, 0
), street AS (
  SELECT 0 AS since, crime_id, month, districtName, crime_type, last_outcome, latitude, longitude FROM typed_street
  UNION ALL
  SELECT p.k, l.crime_id, l.month,
         replace(regexp_extract(regexp_extract(l.file_name, '[^/]*$'), '^\d{4}-\d{2}-(.+)-street\.csv$', 1), '-', ' '),
         l.crime_type, l.last_outcome, l.latitude, l.longitude
  FROM parsed_street_lines l JOIN arrivals a USING (file_name) JOIN points p ON p.month = a.month
), outcomes AS (
  SELECT 0 AS since, crime_id, month, outcome_type FROM stored_outcome_entries
  UNION ALL
  SELECT p.k, l.crime_id, l.month, l.outcome_type
  FROM parsed_outcome_lines l JOIN arrivals a USING (file_name) JOIN points p ON p.month = a.month
), counts AS (
  SELECT s.k, s.districtName, s.crime_type AS crimeType,
         CASE WHEN o.crime_id IS NOT NULL THEN o.outcome_type ELSE s.last_outcome END AS lastOutcome, count(*) AS n
  FROM (SELECT p.k, r.*, row_number() OVER (PARTITION BY p.k, crime_id ORDER BY
                 r.month DESC NULLS LAST, districtName DESC NULLS LAST, crime_type DESC NULLS LAST,
                 last_outcome DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS pick
        FROM points p JOIN street r ON r.since <= p.k WHERE crime_id IS NOT NULL) s
  LEFT JOIN (SELECT p.k, r.*, row_number() OVER (PARTITION BY p.k, crime_id ORDER BY
                      r.month DESC NULLS LAST, outcome_type DESC NULLS LAST) AS pick
             FROM points p JOIN outcomes r ON r.since <= p.k WHERE crime_id IS NOT NULL) o
    ON o.k = s.k AND o.crime_id = s.crime_id AND o.pick = 1
  WHERE s.pick = 1 GROUP BY ALL
), sides AS (
  SELECT k, districtName, crimeType, lastOutcome, 0 AS before, n AS after FROM counts WHERE k > 0
  UNION ALL SELECT k + 1, districtName, crimeType, lastOutcome, n, 0 FROM counts WHERE k < (SELECT max(k) FROM points)
)
SELECT p.month AS delivery, districtName, crimeType, lastOutcome,
       CAST(sum(before) AS BIGINT) AS crimes_before, CAST(sum(after) AS BIGINT) AS crimes_after
FROM sides JOIN points p USING (k) GROUP BY ALL HAVING sum(before) <> sum(after)
