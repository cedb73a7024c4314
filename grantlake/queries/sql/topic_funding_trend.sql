WITH years AS (
    SELECT topic_code, year, count(*) AS projects, sum(amount) AS funding
    FROM (SELECT DISTINCT project_id, topic_code FROM bridge_project_topic JOIN dim_topic USING (topic_id))
    JOIN project_grants USING (project_id)
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, earlier.funding AS previous_funding,
    sum(now.funding) OVER (PARTITION BY now.topic_code ORDER BY now.year) AS cumulative_funding
FROM years AS now
LEFT JOIN years AS earlier ON earlier.topic_code = now.topic_code AND earlier.year = now.year - 1
