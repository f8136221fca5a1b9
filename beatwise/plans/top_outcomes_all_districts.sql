-- needs: merged_crimes
SELECT districtName, crimeType, CAST(place AS INTEGER) AS place, lastOutcome, n, cell
FROM (SELECT districtName, crimeType, lastOutcome, n,
             row_number() OVER (PARTITION BY districtName, crimeType ORDER BY n DESC, lastOutcome ASC NULLS LAST) AS place,
             lastOutcome || ' (' || CAST(round(CAST(CAST(CAST(n AS DOUBLE)
                 / CAST(sum(n) OVER (PARTITION BY districtName, crimeType) AS DOUBLE) * 100 AS VARCHAR)
                 AS DECIMAL(38, 18)), 1) AS VARCHAR) || '%)' AS cell
      FROM (SELECT districtName, crimeType, lastOutcome, count(*) AS n FROM merged_crimes
            WHERE crimeType IS NOT NULL GROUP BY ALL) c) r
WHERE place <= 3
