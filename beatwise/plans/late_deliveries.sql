SELECT source_file, received_at, rows,
       CAST(floor((epoch_us(received_at) - epoch_us(month_end)) / 86400000000.0) AS INTEGER) AS days_late
FROM (SELECT source_file, received_at, count(*) AS rows,
             CAST(CAST(substr(source_file, 1, 7) || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMPTZ) AS month_end
      FROM (SELECT source_file, received_at FROM street_reports
            UNION ALL SELECT source_file, received_at FROM outcome_reports) f
      WHERE regexp_matches(source_file, '^\d{4}-\d{2}/')
        AND TRY_CAST(substr(source_file, 1, 7) || '-01' AS DATE) IS NOT NULL
      GROUP BY source_file, received_at) d
WHERE epoch_us(received_at) - epoch_us(month_end) > 60 * 86400000000
