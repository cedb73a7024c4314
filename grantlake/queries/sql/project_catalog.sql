SELECT * FROM project_catalog_export
ORDER BY year DESC NULLS LAST, project_id NULLS LAST, program NULLS LAST
LIMIT 1000
