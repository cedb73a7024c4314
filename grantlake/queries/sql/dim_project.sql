SELECT project_id, acronym, title, abstract, start_date, end_date, duration_days, total_cost,
    ec_max_contribution, country, status, year(start_date)::INTEGER AS year
FROM silver_project
