-- needs: merged_with_month
WITH newest AS (SELECT max(date_trunc('month', month)) AS m FROM merged_with_month WHERE month IS NOT NULL)
SELECT districtName, count(*) AS open_cases,
       count(*) FILTER (WHERE (year(n.m) * 12 + month(n.m)) - (year(month) * 12 + month(month)) >= 12) AS stale_cases,
       max(CAST(n.m AS DATE)) AS newest_month
FROM merged_with_month, newest n
WHERE month IS NOT NULL AND lastOutcome IN (SELECT outcome_type FROM outcome_groups WHERE outcome_group = 'open')
GROUP BY districtName
