-- The merged crime table: one row per distinct street crime id.
WITH street AS (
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
         crime_type, last_outcome
  FROM street_reports WHERE crime_id IS NOT NULL
), s AS (
  SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY
           month DESC NULLS LAST, districtName DESC NULLS LAST, crime_type DESC NULLS LAST,
           last_outcome DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS pick
  FROM street
), o AS (
  SELECT crime_id, outcome_type, row_number() OVER (PARTITION BY crime_id ORDER BY
           CASE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN TRY_CAST(month || '-01' AS DATE)
                WHEN regexp_full_match(month, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(month AS DATE) END
             DESC NULLS LAST,
           outcome_type DESC NULLS LAST) AS pick
  FROM outcome_reports WHERE crime_id IS NOT NULL
)
SELECT s.crime_id AS crimeId, s.districtName, s.latitude, s.longitude, s.crime_type AS crimeType,
       CASE WHEN o.crime_id IS NOT NULL THEN o.outcome_type ELSE s.last_outcome END AS lastOutcome
FROM s LEFT JOIN o ON s.crime_id = o.crime_id AND o.pick = 1
WHERE s.pick = 1
