-- needs: monthly_grid
SELECT districtName, month, crimes, trailing_mean, trailing_stddev
FROM (SELECT *, avg(crimes) OVER w AS trailing_mean, stddev_samp(crimes) OVER w AS trailing_stddev
      FROM monthly_grid
      WINDOW w AS (PARTITION BY districtName ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)) s
WHERE month >= DATE '2020-01-01' AND crimes > trailing_mean + 3 * trailing_stddev
