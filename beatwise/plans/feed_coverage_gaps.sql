WITH months AS (
  SELECT CAST(range AS DATE) AS month FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)
), owed AS (
  SELECT feed, district_slug, month, strftime(month, '%Y-%m') || '-' || district_slug || '-' || feed || '.csv' AS name
  FROM police_forces, months, (VALUES ('street'), ('outcomes')) f(feed)
), missing AS (
  SELECT feed, district_slug, month FROM owed
  WHERE (feed = 'street' AND name NOT IN (SELECT regexp_extract(source_file, '[^/]*$') FROM street_reports))
     OR (feed = 'outcomes' AND name NOT IN (SELECT regexp_extract(source_file, '[^/]*$') FROM outcome_reports))
), starts AS (
  SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS starts
  FROM missing WINDOW w AS (PARTITION BY feed, district_slug ORDER BY month)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY feed, district_slug ORDER BY month) AS run FROM starts
)
SELECT feed, district_slug, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months
FROM runs GROUP BY feed, district_slug, run
