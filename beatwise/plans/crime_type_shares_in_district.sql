-- needs: merged_crimes
SELECT crimeType,
       CAST(round(CAST(CAST(CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100 AS VARCHAR)
                       AS DECIMAL(38, 18)), 1) AS VARCHAR) || '%' AS cn
FROM (SELECT crimeType, count(*) AS n FROM merged_crimes
      WHERE districtName = 'kestmoor metropolitan' GROUP BY crimeType) counts
ORDER BY n DESC, crimeType ASC NULLS LAST
