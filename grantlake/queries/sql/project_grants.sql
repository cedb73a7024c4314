SELECT project_id, p.year, coalesce(sum(ec_contribution), 0) AS amount
FROM dim_project AS p LEFT JOIN fact_funding_once USING (project_id)
WHERE project_id IS NOT NULL
GROUP BY ALL
