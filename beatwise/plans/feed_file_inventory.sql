SELECT source_file, feed,
       replace(regexp_extract(regexp_extract(source_file, '[^/]*$'),
               CASE WHEN feed = 'street' THEN '^\d{4}-\d{2}-(.+)-street\.csv$'
                    ELSE '^\d{4}-\d{2}-(.+)-outcomes\.csv$' END, 1), '-', ' ') AS districtName,
       count(*) AS rows, count(*) FILTER (WHERE crime_id IS NULL) AS rows_without_id,
       count(DISTINCT crime_id) AS distinct_ids,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT source_file, crime_id, received_at, 'street' AS feed FROM street_reports
      UNION ALL
      SELECT source_file, crime_id, received_at, 'outcomes' AS feed FROM outcome_reports) f
GROUP BY source_file, feed
