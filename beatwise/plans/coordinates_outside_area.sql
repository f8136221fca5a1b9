-- needs: chosen_street_rows
SELECT crime_id, lsoa_code, distance_km
FROM (SELECT c.crime_id, c.lsoa_code,
             2 * 6371.0088 * asin(sqrt(least(1.0,
                 pow(sin((radians(a.centroid_lat) - radians(c.latitude)) / 2), 2)
                 + cos(radians(c.latitude)) * cos(radians(a.centroid_lat))
                   * pow(sin((radians(a.centroid_lon) - radians(c.longitude)) / 2), 2)))) AS distance_km
      FROM chosen_street_rows c JOIN lsoa_areas a ON a.lsoa_code = c.lsoa_code
      WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL) d
WHERE distance_km > 5
