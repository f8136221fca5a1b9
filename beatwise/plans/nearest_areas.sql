-- needs: chosen_street_rows
SELECT crime_id, nearest_lsoa_code, distance_km, coalesce(nearest_lsoa_code = filed, false) AS matches
FROM (SELECT c.crime_id, c.lsoa_code AS filed, a.lsoa_code AS nearest_lsoa_code,
             2 * 6371.0088 * asin(sqrt(least(1.0,
                 pow(sin((radians(a.centroid_lat) - radians(c.latitude)) / 2), 2)
                 + cos(radians(c.latitude)) * cos(radians(a.centroid_lat))
                   * pow(sin((radians(a.centroid_lon) - radians(c.longitude)) / 2), 2)))) AS distance_km
      FROM chosen_street_rows c, lsoa_areas a
      WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.latitude BETWEEN -90 AND 90) d
QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY distance_km, nearest_lsoa_code) = 1
