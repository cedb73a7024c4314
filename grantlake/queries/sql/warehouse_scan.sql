SELECT project_id, title, abstract, start_date, org_sk, name, ec_contribution
FROM fact_funding
JOIN dim_organization AS o USING (org_sk)
JOIN dim_project AS p USING (project_id)
WHERE o.country = 'DE' AND p.year = 2023
