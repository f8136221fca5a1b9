SELECT * FROM street_reports
WHERE regexp_matches(source_file, '^\d{4}-\d{2}/')
  AND TRY_CAST(substr(source_file, 1, 7) || '-01' AS DATE) IS NOT NULL
  AND received_at > CAST(CAST(substr(source_file, 1, 7) || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMPTZ) + INTERVAL 60 DAY
