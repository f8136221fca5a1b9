-- needs: chosen_street_rows
SELECT crime_type, CAST(place AS INTEGER) AS place, lsoa_code, crimes
FROM (SELECT crime_type, lsoa_code, crimes,
             row_number() OVER (PARTITION BY crime_type ORDER BY crimes DESC, lsoa_code ASC) AS place
      FROM (SELECT crime_type, lsoa_code, count(*) AS crimes FROM chosen_street_rows
            WHERE crime_type IS NOT NULL AND lsoa_code IS NOT NULL GROUP BY ALL) c) r
WHERE place <= 5
