-- needs: monthly_grid
SELECT districtName, month, crimes,
       CAST(sum(crimes) OVER (PARTITION BY districtName ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS crimes_3m
FROM monthly_grid
