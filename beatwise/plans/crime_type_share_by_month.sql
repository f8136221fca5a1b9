-- needs: chosen_street_rows
SELECT month, crime_type, crimes, crimes / CAST(sum(crimes) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM (SELECT CAST(date_trunc('month', month) AS DATE) AS month, crime_type, count(*) AS crimes
      FROM chosen_street_rows WHERE month IS NOT NULL GROUP BY ALL) c
