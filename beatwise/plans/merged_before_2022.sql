-- needs: typed_street, stored_outcome_entries
SELECT s.crime_id AS crimeId, s.districtName, s.latitude, s.longitude, s.crime_type AS crimeType,
       CASE WHEN o.crime_id IS NOT NULL THEN o.outcome_type ELSE s.last_outcome END AS lastOutcome
FROM (SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY
               month DESC NULLS LAST, districtName DESC NULLS LAST, crime_type DESC NULLS LAST,
               last_outcome DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS pick
      FROM (SELECT crime_id, month, districtName, crime_type, last_outcome, latitude, longitude FROM typed_street WHERE received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00') st WHERE crime_id IS NOT NULL) s
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY crime_id ORDER BY
                    month DESC NULLS LAST, outcome_type DESC NULLS LAST) AS pick
           FROM (SELECT crime_id, month, outcome_type FROM stored_outcome_entries WHERE received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00') ot WHERE crime_id IS NOT NULL) o
  ON s.crime_id = o.crime_id AND o.pick = 1
WHERE s.pick = 1
