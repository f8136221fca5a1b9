-- needs: chosen_street_rows
WITH a AS (
  SELECT l.district_slug, l.lsoa_code, count(c.crime_id) AS n
  FROM lsoa_areas l LEFT JOIN chosen_street_rows c ON c.lsoa_code = l.lsoa_code GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY district_slug ORDER BY n DESC, lsoa_code) AS k FROM a
), held AS (
  -- The crimes of a district's k busiest areas, by joining each place with those up to it.
  SELECT r.district_slug, r.k, sum(b.n) AS crimes FROM ranked r
  JOIN ranked b ON b.district_slug = r.district_slug AND b.k <= r.k GROUP BY ALL
), totals AS (SELECT district_slug, count(*) AS areas, sum(n) AS crimes FROM a GROUP BY district_slug)
SELECT district_slug, areas, CAST(crimes AS BIGINT) AS crimes, areas_half, areas_half / areas AS area_share
FROM (SELECT t.*, CASE WHEN t.crimes = 0 THEN 0 ELSE
        (SELECT min(k) FROM held h WHERE h.district_slug = t.district_slug AND h.crimes * 2 >= t.crimes) END AS areas_half
      FROM totals t) x
