SELECT DISTINCT l.project_id, org_sk, ec_contribution, net_ec_contribution, l.total_cost, year
FROM silver_org_project AS l
JOIN dim_organization USING (organisation_id)
LEFT JOIN dim_project AS p ON p.project_id = l.project_id
WHERE l.project_id IS NOT NULL
