-- needs: monthly_grid
SELECT districtName, month, crimes, prev_crimes,
       CASE WHEN prev_crimes <> 0 THEN (crimes - prev_crimes) / CAST(prev_crimes AS DOUBLE) * 100 END AS change_pct
FROM (SELECT *, lag(crimes) OVER (PARTITION BY districtName ORDER BY month) AS prev_crimes FROM monthly_grid) g
