SELECT project_id, title, p.year, program_code AS program, program_name, org_sk, name, o.country,
    ec_contribution
FROM dim_project AS p
LEFT JOIN bridge_project_program USING (project_id)
LEFT JOIN dim_program USING (program_id)
LEFT JOIN fact_funding USING (project_id)
LEFT JOIN dim_organization AS o USING (org_sk)
