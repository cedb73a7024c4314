SELECT project_id, status_id
FROM dim_project LEFT JOIN dim_status ON status = status_name
WHERE EXISTS (SELECT 1 FROM dim_status)
