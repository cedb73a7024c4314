WITH newest AS (
    SELECT * FROM cleaned_updates WHERE project_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY modified_at DESC, update_id) = 1
), compared AS (
    SELECT project_id, update_id, list_filter([
        CASE WHEN n.acronym IS DISTINCT FROM o.acronym THEN 'acronym' END,
        CASE WHEN n.title IS DISTINCT FROM o.title THEN 'title' END,
        CASE WHEN n.abstract IS DISTINCT FROM o.abstract THEN 'abstract' END,
        CASE WHEN n.start_date IS DISTINCT FROM o.start_date THEN 'start_date' END,
        CASE WHEN n.end_date IS DISTINCT FROM o.end_date THEN 'end_date' END,
        CASE WHEN n.total_cost IS DISTINCT FROM o.total_cost THEN 'total_cost' END,
        CASE WHEN n.ec_max_contribution IS DISTINCT FROM o.ec_max_contribution
            THEN 'ec_max_contribution' END,
        CASE WHEN n.country IS DISTINCT FROM o.country THEN 'country' END,
        CASE WHEN n.status IS DISTINCT FROM o.status THEN 'status' END
    ], lambda name: name IS NOT NULL) AS changed_columns
    FROM newest AS n JOIN dim_project AS o USING (project_id)
)
SELECT project_id, 'changed' AS change, changed_columns, update_id
FROM compared WHERE len(changed_columns) > 0
UNION ALL
SELECT project_id, 'added', [], update_id FROM newest ANTI JOIN dim_project USING (project_id)
