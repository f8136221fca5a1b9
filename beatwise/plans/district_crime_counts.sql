-- needs: merged_crimes
SELECT districtName, count(*) AS crime_count FROM merged_crimes GROUP BY districtName
