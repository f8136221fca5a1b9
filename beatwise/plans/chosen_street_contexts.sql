-- needs: typed_street
SELECT crime_id, districtName, context
FROM (SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY
               month DESC NULLS LAST, districtName DESC NULLS LAST, crime_type DESC NULLS LAST,
               last_outcome DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
               lsoa_code DESC NULLS LAST, location DESC NULLS LAST, source_file DESC NULLS LAST,
               context DESC NULLS LAST) AS pick
      FROM typed_street WHERE crime_id IS NOT NULL) ranked
WHERE pick = 1 AND context IS NOT NULL
