SELECT replace(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^\d{4}-\d{2}-(.+)-street\.csv$', 1), '-', ' ') AS districtName,
       CAST(substr(source_file, 1, 7) || '-01' AS DATE) AS month,
       count(DISTINCT crime_id) AS crimes
FROM street_reports
WHERE crime_id IS NOT NULL AND regexp_matches(source_file, '^\d{4}-\d{2}/')
  AND TRY_CAST(substr(source_file, 1, 7) || '-01' AS DATE) IS NOT NULL
  AND received_at <= CAST(CAST(substr(source_file, 1, 7) || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMPTZ) + INTERVAL 60 DAY
GROUP BY ALL
