-- needs: monthly_grid
SELECT districtName,
       CAST(quantile_disc(crimes, 0.5) AS BIGINT) AS p50,
       CAST(quantile_disc(crimes, 0.9) AS BIGINT) AS p90
FROM monthly_grid GROUP BY districtName
