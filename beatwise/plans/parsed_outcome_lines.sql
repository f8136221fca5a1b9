-- needs: classified_feed_lines
SELECT file_name, line_no, f[1] AS crime_id,
       CASE WHEN regexp_full_match(f[2], '\d{4}-\d{2}') THEN TRY_CAST(f[2] || '-01' AS DATE)
            WHEN regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(f[2] AS DATE) END AS month,
       f[3] AS reported_by, f[4] AS falls_within,
       CASE WHEN regexp_full_match(trim(f[5]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(trim(f[6]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)) THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS latitude,
       f[7] AS location, f[8] AS lsoa_code, f[9] AS lsoa_name, f[10] AS outcome_type
FROM classified_feed_lines
WHERE feed = 'outcomes' AND reason IS NULL
