-- needs: merged_crimes
SELECT CAST(grouping(districtName, crimeType, lastOutcome) AS INTEGER) AS level,
       districtName, crimeType, lastOutcome, count(*) AS crimes
FROM merged_crimes
GROUP BY CUBE (districtName, crimeType, lastOutcome)
