-- needs: merged_crimes
SELECT districtName, CAST(place AS INTEGER) AS place,
       CAST(lat AS VARCHAR) || '00000' AS latitude, CAST(lon AS VARCHAR) || '00000' AS longitude, cn
FROM (SELECT districtName, lat, lon,
             row_number() OVER (PARTITION BY districtName ORDER BY n DESC, lat ASC NULLS LAST, lon ASC NULLS LAST) AS place,
             CAST(round(CAST(CAST(CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY districtName) AS DOUBLE) * 100
                                  AS VARCHAR) AS DECIMAL(38, 18)), 1) AS VARCHAR) || '%' AS cn
      FROM (SELECT districtName,
                   round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)), 1) AS lat,
                   round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)), 1) AS lon, count(*) AS n
            FROM merged_crimes WHERE latitude IS NOT NULL GROUP BY 1, 2, 3) c) r
WHERE place <= 3
