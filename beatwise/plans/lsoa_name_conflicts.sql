SELECT s.lsoa_code, s.seen_name, a.lsoa_name AS reference_name, s.rows
FROM (SELECT lsoa_code, lsoa_name AS seen_name, count(*) AS rows
      FROM (SELECT lsoa_code, lsoa_name FROM street_reports
            UNION ALL SELECT lsoa_code, lsoa_name FROM outcome_reports) f
      WHERE lsoa_code IS NOT NULL GROUP BY ALL) s
LEFT JOIN lsoa_areas a ON a.lsoa_code = s.lsoa_code
WHERE a.lsoa_code IS NULL OR s.seen_name IS DISTINCT FROM a.lsoa_name
