-- needs: typed_street, stored_outcome_entries
-- The state of every crime after each arrival, found anew for each moment, then cut where it changes.
WITH moments AS (
  SELECT crime_id, received_at AS t FROM typed_street WHERE crime_id IS NOT NULL
  UNION SELECT crime_id, received_at FROM stored_outcome_entries WHERE crime_id IS NOT NULL
), s AS (
  SELECT m.crime_id, m.t, r.districtName, r.latitude, r.longitude, r.crime_type, r.last_outcome,
         row_number() OVER (PARTITION BY m.crime_id, m.t ORDER BY
           r.month DESC NULLS LAST, r.districtName DESC NULLS LAST, r.crime_type DESC NULLS LAST,
           r.last_outcome DESC NULLS LAST, r.latitude DESC NULLS LAST, r.longitude DESC NULLS LAST) AS pick
  FROM moments m JOIN typed_street r ON r.crime_id = m.crime_id AND r.received_at <= m.t
), o AS (
  SELECT m.crime_id, m.t, r.outcome_type, row_number() OVER (PARTITION BY m.crime_id, m.t ORDER BY
           r.month DESC NULLS LAST, r.outcome_type DESC NULLS LAST) AS pick
  FROM moments m JOIN stored_outcome_entries r ON r.crime_id = m.crime_id AND r.received_at <= m.t
), states AS (
  SELECT s.crime_id, s.t, s.districtName, s.latitude, s.longitude, s.crime_type AS crimeType,
         CASE WHEN o.crime_id IS NOT NULL THEN o.outcome_type ELSE s.last_outcome END AS lastOutcome
  FROM s LEFT JOIN o ON o.crime_id = s.crime_id AND o.t = s.t AND o.pick = 1
  WHERE s.pick = 1
), marked AS (
  SELECT *, lag(t) OVER w IS NULL
       OR lag(districtName) OVER w IS DISTINCT FROM districtName OR lag(latitude) OVER w IS DISTINCT FROM latitude
       OR lag(longitude) OVER w IS DISTINCT FROM longitude OR lag(crimeType) OVER w IS DISTINCT FROM crimeType
       OR lag(lastOutcome) OVER w IS DISTINCT FROM lastOutcome AS begins
  FROM states WINDOW w AS (PARTITION BY crime_id ORDER BY t)
)
SELECT crime_id AS crimeId, t AS valid_from, lead(t) OVER (PARTITION BY crime_id ORDER BY t) AS valid_to,
       districtName, latitude, longitude, crimeType, lastOutcome
FROM marked WHERE begins
