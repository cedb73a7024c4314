SELECT date, strftime(date, '%Y%m%d')::INTEGER AS date_key, year(date)::INTEGER AS year,
    quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month, monthname(date) AS month_name,
    week(date)::INTEGER AS week, isodow(date)::INTEGER AS dow
FROM (SELECT start_date AS date FROM dim_project UNION SELECT end_date FROM dim_project)
WHERE date IS NOT NULL
