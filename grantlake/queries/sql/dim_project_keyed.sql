WITH first_codes AS (
    SELECT $trim(project_id) AS project_id, arg_min(legal_basis, line_no) AS program
    FROM raw_legal_basis WHERE legal_basis <> '' GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY line_no) AS project_sk, project_id, title, abstract, program,
    country, p.start_date::DATE AS start_date, end_date::DATE AS end_date, duration_days,
    year(p.start_date)::INTEGER AS year
FROM silver_project AS p LEFT JOIN first_codes USING (project_id)
WHERE project_id IS NOT NULL
