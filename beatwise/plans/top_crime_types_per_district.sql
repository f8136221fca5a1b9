-- needs: merged_crimes
SELECT districtName,
       max(cell) FILTER (WHERE place = 1) AS place_1,
       max(cell) FILTER (WHERE place = 2) AS place_2,
       max(cell) FILTER (WHERE place = 3) AS place_3
FROM (SELECT districtName,
             row_number() OVER (PARTITION BY districtName ORDER BY n DESC, crimeType ASC NULLS LAST) AS place,
             crimeType || ' (' || CAST(round(CAST(CAST(CAST(n AS DOUBLE)
                 / CAST(sum(n) OVER (PARTITION BY districtName) AS DOUBLE) * 100 AS VARCHAR)
                 AS DECIMAL(38, 18)), 1) AS VARCHAR) || '%)' AS cell
      FROM (SELECT districtName, crimeType, count(*) AS n FROM merged_crimes GROUP BY ALL) counts) ranked
GROUP BY districtName
