SELECT row_number() OVER (ORDER BY min(line_no)) AS org_sk, organisation_id,
    count(DISTINCT (project_id, ec_contribution, net_ec_contribution, total_cost))
        FILTER (project_id IS NOT NULL AND organisation_id IS NOT NULL) AS fact_rows
FROM silver_org_project
GROUP BY organisation_id
