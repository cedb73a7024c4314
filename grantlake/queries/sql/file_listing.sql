SELECT folder_id || '/' || file AS path, strlen(coalesce(content, '')) AS bytes,
    strftime(modified_at, '%Y-%m-%dT%H:%M:%S+00:00') AS modified_utc,
    row_number() OVER (ORDER BY folder_id || '/' || file) AS position
FROM land_uploads JOIN bronze_uploads USING (upload_id)
WHERE stored
