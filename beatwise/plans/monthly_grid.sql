-- needs: chosen_street_rows
SELECT d.districtName, CAST(g.month AS DATE) AS month, coalesce(c.crimes, 0) AS crimes
FROM (SELECT DISTINCT districtName FROM chosen_street_rows WHERE month IS NOT NULL) d
CROSS JOIN (SELECT CAST(range AS DATE) AS month
            FROM range(DATE '2019-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) g
LEFT JOIN (SELECT districtName, date_trunc('month', month) AS month, count(*) AS crimes
           FROM chosen_street_rows WHERE month IS NOT NULL GROUP BY ALL) c
  ON c.districtName = d.districtName AND c.month = g.month
