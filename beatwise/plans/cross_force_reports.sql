SELECT reported_by, falls_within, count(*) AS rows
FROM street_reports WHERE reported_by <> falls_within GROUP BY ALL
