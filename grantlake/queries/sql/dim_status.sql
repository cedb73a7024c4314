SELECT status AS status_name, row_number() OVER (ORDER BY min(line_no)) AS status_id
FROM silver_project
WHERE status IS NOT NULL
GROUP BY status
