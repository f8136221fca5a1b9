-- needs: chosen_street_rows
WITH c AS (
  SELECT crime_id, crime_type, year(month) * 12 + month(month) AS m, radians(latitude) AS lat, radians(longitude) AS lon
  FROM chosen_street_rows
  WHERE month IS NOT NULL AND crime_type IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
), hits AS (
  SELECT DISTINCT a.crime_id FROM c a JOIN c b ON b.crime_type = a.crime_type AND b.m = a.m + 1
    AND abs(b.lat - a.lat) < 0.0001
    AND 2 * 6371.0088 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 0.2
)
SELECT c.crime_type, count(*) AS crimes, count(h.crime_id) AS followed, count(h.crime_id) / count(*) AS share
FROM c LEFT JOIN hits h USING (crime_id) GROUP BY c.crime_type
