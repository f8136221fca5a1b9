-- needs: merged_crimes
WITH v AS (SELECT districtName, coalesce(crimeType, chr(0) || 'null') AS component, count(*) AS n
           FROM merged_crimes GROUP BY ALL),
     d AS (SELECT DISTINCT districtName FROM v),
     norms AS (SELECT districtName, sqrt(sum(n * n)) AS norm FROM v GROUP BY districtName)
SELECT a.districtName AS district_a, b.districtName AS district_b,
       coalesce((SELECT sum(x.n * y.n) FROM v x JOIN v y ON x.component = y.component
                 WHERE x.districtName = a.districtName AND y.districtName = b.districtName), 0)
         / (na.norm * nb.norm) AS cosine
FROM d a JOIN d b ON a.districtName < b.districtName
JOIN norms na ON na.districtName = a.districtName
JOIN norms nb ON nb.districtName = b.districtName
