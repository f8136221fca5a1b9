SELECT crime_id, count(*) AS outcome_rows,
       max(CASE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN TRY_CAST(month || '-01' AS DATE)
                WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(month AS DATE) END) AS latest_month
FROM outcome_reports
WHERE crime_id IS NOT NULL
  AND crime_id NOT IN (SELECT crime_id FROM street_reports WHERE crime_id IS NOT NULL)
GROUP BY crime_id
