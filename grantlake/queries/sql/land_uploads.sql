SELECT upload_id, CASE WHEN error IS NULL THEN name ELSE file_name END AS file,
    CASE WHEN error IS NULL THEN size_bytes END AS bytes, error IS NULL AS ok, error,
    count(error) OVER (PARTITION BY batch_id) = 0 AS batch_ok,
    error IS NULL AND row_number() OVER (
        PARTITION BY folder_id, name, error ORDER BY received_at DESC, upload_id DESC
    ) = 1 AS stored
FROM checked_uploads
