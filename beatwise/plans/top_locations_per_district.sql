-- needs: chosen_street_rows
SELECT districtName, CAST(place AS INTEGER) AS place, location, crimes
FROM (SELECT districtName, location, crimes,
             row_number() OVER (PARTITION BY districtName ORDER BY crimes DESC, location ASC) AS place
      FROM (SELECT districtName, location, count(*) AS crimes FROM chosen_street_rows
            WHERE location IS NOT NULL GROUP BY ALL) c) r
WHERE place <= 5
