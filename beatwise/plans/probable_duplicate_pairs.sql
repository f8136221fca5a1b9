-- needs: chosen_street_rows
SELECT a.crime_id AS crime_id_a, b.crime_id AS crime_id_b
FROM chosen_street_rows a
JOIN chosen_street_rows b
  ON a.districtName = b.districtName AND a.month = b.month AND a.crime_type = b.crime_type
 AND a.lsoa_code = b.lsoa_code AND a.latitude = b.latitude AND a.longitude = b.longitude
WHERE a.crime_id < b.crime_id
