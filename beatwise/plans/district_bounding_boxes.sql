-- needs: chosen_street_rows
SELECT districtName, count(*) AS crimes, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon
FROM chosen_street_rows WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY districtName
