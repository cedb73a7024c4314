WITH items AS (SELECT $trim(project_id) AS id FROM raw_web_items),
links AS (SELECT $trim(project_id) AS id FROM raw_web_links)
SELECT project_id,
    (SELECT count(*) FROM items WHERE id = project_id)::INTEGER AS num_web_items,
    (SELECT count(*) FROM links WHERE id = project_id)::INTEGER AS num_links
FROM dim_project
WHERE project_id IS NOT NULL
