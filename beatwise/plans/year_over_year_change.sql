-- needs: monthly_grid
SELECT districtName, year, crimes, prev_crimes,
       CASE WHEN prev_crimes <> 0 THEN (crimes - prev_crimes) / CAST(prev_crimes AS DOUBLE) * 100 END AS change_pct
FROM (SELECT *, lag(crimes) OVER (PARTITION BY districtName ORDER BY year) AS prev_crimes
      FROM (SELECT districtName, CAST(year(month) AS INTEGER) AS year, CAST(sum(crimes) AS BIGINT) AS crimes
            FROM monthly_grid GROUP BY ALL) y) g
