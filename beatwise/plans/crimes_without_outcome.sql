-- needs: merged_crimes
SELECT districtName, crimeType, count(*) AS crimes
FROM merged_crimes
WHERE crimeId NOT IN (SELECT crime_id FROM outcome_reports WHERE crime_id IS NOT NULL)
GROUP BY ALL
