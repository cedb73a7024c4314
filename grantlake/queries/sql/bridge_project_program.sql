SELECT DISTINCT $trim(l.project_id) AS project_id, program_id
FROM raw_legal_basis AS l JOIN dim_program ON legal_basis = program_code
WHERE l.project_id <> ''
