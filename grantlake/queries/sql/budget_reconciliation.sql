SELECT *, round(allocated - ec_max_contribution, 2) + 0 AS difference,
    CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'match'
        WHEN difference > 0 THEN 'over' ELSE 'under' END AS verdict
FROM (
    SELECT project_id, ec_max_contribution, count(DISTINCT organisation_id) AS organisations,
        count(org_sk) - count(ec_contribution) AS unknown_amounts, sum(ec_contribution) AS allocated
    FROM dim_project LEFT JOIN fact_funding_once USING (project_id)
    WHERE project_id IS NOT NULL
    GROUP BY ALL
)
