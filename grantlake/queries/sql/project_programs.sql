SELECT DISTINCT project_id, program_code
FROM bridge_project_program JOIN dim_program USING (program_id)
