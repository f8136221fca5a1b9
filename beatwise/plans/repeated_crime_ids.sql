-- needs: typed_street
SELECT crime_id, count(*) AS rows, count(DISTINCT month) AS months,
       count(DISTINCT districtName) AS districts,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM street_reports s2
                                          WHERE s2.crime_id = t.crime_id) d) AS exact_repeats
FROM typed_street t
WHERE crime_id IS NOT NULL
GROUP BY crime_id
HAVING count(*) >= 2
