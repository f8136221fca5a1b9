-- needs: chosen_street_rows
SELECT c.crime_id, c.crime_type,
       CAST((year(o.first_month) - year(c.month)) * 12 + month(o.first_month) - month(c.month) AS INTEGER) AS delay
FROM chosen_street_rows c
JOIN (SELECT crime_id,
             min(CASE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN TRY_CAST(month || '-01' AS DATE)
                      WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(month AS DATE) END) AS first_month
      FROM outcome_reports WHERE crime_id IS NOT NULL GROUP BY crime_id) o ON o.crime_id = c.crime_id
WHERE c.month IS NOT NULL AND o.first_month IS NOT NULL
