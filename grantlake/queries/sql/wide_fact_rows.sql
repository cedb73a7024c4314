WITH grants AS (
    SELECT project_id, org_sk, sum(ec_contribution) AS amount FROM fact_funding_once GROUP BY ALL
), priorities AS (
    SELECT DISTINCT $trim(project_id) AS project_id, priority_sk
    FROM raw_policy_priorities JOIN dim_policy_priority USING (code)
)
SELECT project_sk, org_sk, topic_id AS topic_sk, priority_sk, program_id AS legal_sk,
    amount / count(*) OVER (PARTITION BY project_sk, org_sk) AS funding_amount,
    duration_days, num_web_items, num_links
FROM dim_project_keyed
JOIN grants USING (project_id)
JOIN project_web_counts USING (project_id)
LEFT JOIN bridge_project_topic USING (project_id)
LEFT JOIN priorities USING (project_id)
LEFT JOIN bridge_project_program USING (project_id)
