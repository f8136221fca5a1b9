-- needs: merged_crimes
SELECT crimeType,
       max(cell) FILTER (WHERE place = 1) AS place_1,
       max(cell) FILTER (WHERE place = 2) AS place_2,
       max(cell) FILTER (WHERE place = 3) AS place_3
FROM (SELECT crimeType,
             row_number() OVER (PARTITION BY crimeType ORDER BY n DESC, lastOutcome ASC NULLS LAST) AS place,
             lastOutcome || ' (' || CAST(round(CAST(CAST(CAST(n AS DOUBLE)
                 / CAST(sum(n) OVER (PARTITION BY crimeType) AS DOUBLE) * 100 AS VARCHAR)
                 AS DECIMAL(38, 18)), 1) AS VARCHAR) || '%)' AS cell
      FROM (SELECT crimeType, lastOutcome, count(*) AS n FROM merged_crimes
            WHERE districtName = 'kestmoor metropolitan' AND crimeType IS NOT NULL
            GROUP BY ALL) counts) ranked
GROUP BY crimeType
