-- needs: chosen_street_rows
SELECT districtName, CAST(date_trunc('month', month) AS DATE) AS month, crime_type, count(*) AS crimes
FROM chosen_street_rows GROUP BY ALL
