-- needs: merged_crimes
WITH tagged AS (
  SELECT m.districtName, f.region
  FROM merged_crimes m
  LEFT JOIN (SELECT DISTINCT ON (replace(district_slug, '-', ' ')) replace(district_slug, '-', ' ') AS dn, region
             FROM police_forces) f ON f.dn = m.districtName
)
SELECT 'all' AS level, NULL::VARCHAR AS region, NULL::VARCHAR AS districtName, count(*) AS crimes FROM tagged
UNION ALL
SELECT 'region', region, NULL, count(*) FROM tagged GROUP BY region
UNION ALL
SELECT 'district', region, districtName, count(*) FROM tagged GROUP BY region, districtName
