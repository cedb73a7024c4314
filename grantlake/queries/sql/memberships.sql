SELECT DISTINCT project_id, organisation_id FROM silver_org_project
WHERE project_id IS NOT NULL AND organisation_id IS NOT NULL
