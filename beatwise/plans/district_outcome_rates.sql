-- needs: merged_with_month
SELECT districtName, year, lastOutcome, crimes,
       crimes / CAST(sum(crimes) OVER (PARTITION BY districtName, year) AS DOUBLE) AS share
FROM (SELECT districtName, CAST(year(month) AS INTEGER) AS year, lastOutcome, count(*) AS crimes
      FROM merged_with_month WHERE month IS NOT NULL GROUP BY ALL) c
