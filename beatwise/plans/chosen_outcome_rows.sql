SELECT crime_id, month, outcome_type
FROM (SELECT crime_id, month, outcome_type,
             row_number() OVER (PARTITION BY crime_id ORDER BY month DESC NULLS LAST,
                                outcome_type DESC NULLS LAST) AS pick
      FROM (SELECT crime_id, outcome_type,
                   CASE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN TRY_CAST(month || '-01' AS DATE)
                        WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(month AS DATE) END AS month
            FROM outcome_reports WHERE crime_id IS NOT NULL) typed) ranked
WHERE pick = 1
