WITH files AS (
  SELECT DISTINCT source_file FROM (SELECT source_file FROM street_reports
                                     UNION ALL SELECT source_file FROM outcome_reports) f
), named AS (
  SELECT source_file,
         regexp_full_match(regexp_extract(source_file, '[^/]*$'), '(\d{4}-\d{2})-(.+)-(street|outcomes)\.csv') AS matched,
         regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(\d{4}-\d{2})-(.+)-(street|outcomes)\.csv$', 1) AS file_month,
         regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(\d{4}-\d{2})-(.+)-(street|outcomes)\.csv$', 2) AS slug,
         split_part(source_file, '/', 1) AS folder
  FROM files
)
SELECT source_file, 'no_match' AS problem FROM named WHERE NOT matched
UNION ALL
SELECT source_file, 'folder_month_mismatch' FROM named WHERE matched AND file_month <> folder
UNION ALL
SELECT source_file, 'unknown_district' FROM named
WHERE matched AND slug NOT IN (SELECT district_slug FROM police_forces)
