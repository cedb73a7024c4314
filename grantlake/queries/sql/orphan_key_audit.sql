WITH mentions AS (
    SELECT 'raw_organization' AS table_name, project_id AS id, line_no FROM raw_organization
    UNION ALL SELECT 'raw_topics', project_id, line_no FROM raw_topics
    UNION ALL SELECT 'raw_legal_basis', project_id, line_no FROM raw_legal_basis
    UNION ALL SELECT 'raw_policy_priorities', project_id, line_no FROM raw_policy_priorities
    UNION ALL SELECT 'raw_science_terms', project_id, line_no FROM raw_science_terms
    UNION ALL SELECT 'raw_web_items', project_id, line_no FROM raw_web_items
    UNION ALL SELECT 'raw_web_links', project_id, line_no FROM raw_web_links
)
SELECT table_name, project_id, count(*) AS records, min(line_no) AS first_line_no
FROM (SELECT *, $trim(id) AS project_id FROM mentions)
ANTI JOIN dim_project USING (project_id)
GROUP BY ALL
