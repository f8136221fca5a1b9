-- needs: merged_before_2022, merged_before_2023
SELECT a.crimeId, CASE WHEN b.crimeId IS NULL THEN 'added' ELSE 'changed' END AS change
FROM merged_before_2023 a LEFT JOIN merged_before_2022 b ON a.crimeId = b.crimeId
WHERE b.crimeId IS NULL
   OR a.districtName IS DISTINCT FROM b.districtName OR a.latitude IS DISTINCT FROM b.latitude
   OR a.longitude IS DISTINCT FROM b.longitude OR a.crimeType IS DISTINCT FROM b.crimeType
   OR a.lastOutcome IS DISTINCT FROM b.lastOutcome
