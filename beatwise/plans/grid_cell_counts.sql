-- needs: merged_crimes
SELECT districtName,
       CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS cell_lat,
       CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS cell_lon,
       count(*) AS crimes
FROM merged_crimes WHERE latitude IS NOT NULL GROUP BY 1, 2, 3
