WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN TRY_CAST(month || '-01' AS DATE)
              WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(month AS DATE) END AS pm,
         CASE WHEN regexp_full_match(trim(latitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(TRY_CAST(trim(latitude) AS DOUBLE))
              THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS plat,
         CASE WHEN regexp_full_match(trim(longitude), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(TRY_CAST(trim(longitude) AS DOUBLE))
              THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS plon,
         replace(regexp_extract(regexp_extract(source_file, '[^/]*$'),
                 '^\d{4}-\d{2}-(.+)-street\.csv$', 1), '-', ' ') AS dn
  FROM street_reports
)
SELECT s.crime_id, s.month, s.reported_by, s.falls_within, s.longitude, s.latitude, s.location,
       s.lsoa_code, s.lsoa_name, s.crime_type, s.last_outcome, s.context, s.source_file, s.received_at,
       r.rule
FROM parsed s,
     (VALUES ('missing_id'), ('bad_month'), ('month_not_file_month'), ('bad_longitude'),
             ('bad_latitude'), ('half_located'), ('bad_file_name')) r(rule)
WHERE (r.rule = 'missing_id' AND s.crime_id IS NULL)
   OR (r.rule = 'bad_month' AND s.pm IS NULL)
   OR (r.rule = 'month_not_file_month' AND strftime(s.pm, '%Y-%m') <> split_part(s.source_file, '/', 1))
   OR (r.rule = 'bad_longitude' AND s.longitude IS NOT NULL AND NOT coalesce(s.plon BETWEEN -180 AND 180, false))
   OR (r.rule = 'bad_latitude' AND s.latitude IS NOT NULL AND NOT coalesce(s.plat BETWEEN -90 AND 90, false))
   OR (r.rule = 'half_located' AND ((s.longitude IS NULL) <> (s.latitude IS NULL)))
   OR (r.rule = 'bad_file_name' AND s.dn = '')
