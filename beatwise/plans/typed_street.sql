-- Street rows with parsed month, coordinates and district name.
SELECT crime_id,
       CASE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN TRY_CAST(month || '-01' AS DATE)
            WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(month AS DATE) END AS month,
       replace(regexp_extract(regexp_extract(source_file, '[^/]*$'),
               '^\d{4}-\d{2}-(.+)-street\.csv$', 1), '-', ' ') AS districtName,
       CASE WHEN regexp_full_match(trim(latitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(trim(latitude) AS DOUBLE))
            THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(trim(longitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(trim(longitude) AS DOUBLE))
            THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
       crime_type, last_outcome, lsoa_code, lsoa_name, location, context, reported_by, falls_within,
       source_file, received_at
FROM street_reports
