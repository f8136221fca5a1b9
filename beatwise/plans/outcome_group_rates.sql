-- needs: merged_with_month
SELECT districtName, year, outcome_group, crimes,
       crimes / CAST(sum(crimes) OVER (PARTITION BY districtName, year) AS DOUBLE) AS share
FROM (SELECT districtName, CAST(year(month) AS INTEGER) AS year, outcome_group, count(*) AS crimes
      FROM merged_with_month m LEFT JOIN outcome_groups g ON g.outcome_type = m.lastOutcome GROUP BY ALL) c
