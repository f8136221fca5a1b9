SELECT DISTINCT source_file,
       replace(regexp_extract(regexp_extract(source_file, '[^/]*$'),
               '^\d{4}-\d{2}-(.+)-street\.csv$', 1), '-', ' ') AS districtName
FROM street_reports
