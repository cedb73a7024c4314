WITH paths AS (
    SELECT $trim(project_id) AS project_id, regexp_extract_all(term_path, '[^/]+') AS pieces
    FROM raw_science_terms
), nodes AS (
    SELECT DISTINCT project_id, '/' || array_to_string(pieces[1:depth], '/') AS node, depth
    FROM (SELECT *, generate_subscripts(pieces, 1)::INTEGER AS depth FROM paths)
)
SELECT node, depth, count(*) AS projects, sum(ec_max_contribution) AS funding
FROM nodes JOIN dim_project USING (project_id)
GROUP BY ALL
