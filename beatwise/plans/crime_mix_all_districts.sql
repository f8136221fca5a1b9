-- needs: merged_crimes
SELECT districtName, crimeType, n,
       CAST(round(CAST(CAST(CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY districtName) AS DOUBLE) * 100
                            AS VARCHAR) AS DECIMAL(38, 18)), 1) AS VARCHAR) || '%' AS cn
FROM (SELECT districtName, crimeType, count(*) AS n FROM merged_crimes GROUP BY ALL) c
