-- needs: merged_crimes
SELECT CAST(lat AS VARCHAR) || '00000' AS latitude,
       CAST(lon AS VARCHAR) || '00000' AS longitude,
       CAST(round(CAST(CAST(CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100 AS VARCHAR)
                       AS DECIMAL(38, 18)), 1) AS VARCHAR) || '%' AS cn
FROM (SELECT round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)), 1) AS lat,
             round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)), 1) AS lon,
             count(*) AS n
      FROM merged_crimes
      WHERE districtName = 'kestmoor metropolitan' AND latitude IS NOT NULL
      GROUP BY 1, 2) cells
ORDER BY n DESC, lat ASC NULLS LAST, lon ASC NULLS LAST
LIMIT 3
