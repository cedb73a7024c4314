SELECT folder_id, name,
    last(modified_at ORDER BY received_at, upload_id) FILTER (received_at < '2025-07-01') AS saved_mtime,
    last(modified_at ORDER BY received_at, upload_id) AS mtime
FROM checked_uploads
WHERE error IS NULL AND name LIKE '%.csv'
GROUP BY ALL
HAVING mtime > coalesce(saved_mtime, '1970-01-01')
