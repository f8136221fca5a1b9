-- needs: chosen_street_rows
SELECT coalesce(a.lsoa_code, c.lsoa_code) AS lsoa_code, a.lsoa_name, a.district_slug,
       coalesce(c.crimes, 0) AS crimes
FROM lsoa_areas a
FULL OUTER JOIN (SELECT lsoa_code, count(*) AS crimes FROM chosen_street_rows
                 WHERE lsoa_code IS NOT NULL GROUP BY lsoa_code) c ON a.lsoa_code = c.lsoa_code
