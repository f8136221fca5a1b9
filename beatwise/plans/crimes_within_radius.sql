-- needs: chosen_street_rows
SELECT crime_id, districtName, distance_km
FROM (SELECT c.crime_id, c.districtName,
             2 * 6371.0088 * asin(sqrt(least(1.0,
                 pow(sin((radians(p.centroid_lat) - radians(c.latitude)) / 2), 2)
                 + cos(radians(c.latitude)) * cos(radians(p.centroid_lat))
                   * pow(sin((radians(p.centroid_lon) - radians(c.longitude)) / 2), 2)))) AS distance_km
      FROM chosen_street_rows c,
           (SELECT centroid_lat, centroid_lon FROM lsoa_areas WHERE district_slug = 'kestmoor-metropolitan'
            ORDER BY lsoa_code LIMIT 1) p
      WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL) d
WHERE distance_km <= 2
