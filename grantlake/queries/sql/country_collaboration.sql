WITH present AS (
    SELECT project_id, country_key, count(*) OVER (PARTITION BY country_key) AS total
    FROM (SELECT DISTINCT project_id, country_key FROM fact_funding_once)
)
SELECT a.country_key AS country_a, b.country_key AS country_b, count(*) AS projects,
    count(*) / (max(a.total) + max(b.total) - count(*)) AS overlap
FROM present AS a JOIN present AS b ON a.project_id = b.project_id AND a.country_key < b.country_key
GROUP BY ALL
