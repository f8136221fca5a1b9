-- needs: parsed_street_lines
SELECT crime_id, month,
       replace(regexp_extract(regexp_extract(file_name, '[^/]*$'), '^\d{4}-\d{2}-(.+)-street\.csv$', 1), '-', ' ') AS districtName,
       crime_type, last_outcome, latitude, longitude
FROM parsed_street_lines
