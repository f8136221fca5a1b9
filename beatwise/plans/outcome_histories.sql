SELECT crime_id,
       list(struct_pack(month := month, outcome_type := outcome_type)
            ORDER BY month ASC NULLS LAST, outcome_type ASC NULLS LAST) AS history
FROM (SELECT DISTINCT crime_id,
             CASE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN TRY_CAST(month || '-01' AS DATE)
                  WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(month AS DATE) END AS month,
             outcome_type
      FROM outcome_reports
      WHERE crime_id IS NOT NULL
        AND crime_id IN (SELECT crime_id FROM street_reports WHERE crime_id IS NOT NULL)) d
GROUP BY crime_id
