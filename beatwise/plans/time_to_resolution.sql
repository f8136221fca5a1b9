-- needs: typed_street, stored_outcome_entries, chosen_street_rows
WITH started AS (
  SELECT crime_id, min(year(month) * 12 + month(month)) AS m FROM typed_street WHERE month IS NOT NULL GROUP BY 1
), resolved AS (
  SELECT crime_id, min(year(month) * 12 + month(month)) AS m FROM stored_outcome_entries
  WHERE month IS NOT NULL AND outcome_type IN (SELECT outcome_type FROM outcome_groups WHERE outcome_group <> 'open')
  GROUP BY 1
), newest AS (SELECT max(year(month) * 12 + month(month)) AS m FROM stored_outcome_entries), times AS (
  SELECT c.crime_type, greatest(coalesce(r.m, n.m) - s.m, 0) AS months, r.m IS NOT NULL AS done
  FROM chosen_street_rows c JOIN started s USING (crime_id) LEFT JOIN resolved r USING (crime_id), newest n
), steps AS (
  SELECT t.crime_type, t.months, count(*) AS resolved,
         (SELECT count(*) FROM times a WHERE a.crime_type IS NOT DISTINCT FROM t.crime_type AND a.months >= t.months) AS at_risk
  FROM times t WHERE done GROUP BY 1, 2
)
SELECT crime_type, CAST(months AS INTEGER) AS months, at_risk, resolved,
       1 - coalesce((SELECT product(1 - b.resolved / b.at_risk) FROM steps b
            WHERE b.crime_type IS NOT DISTINCT FROM s.crime_type AND b.months <= s.months), 1) AS resolved_share
FROM steps s
