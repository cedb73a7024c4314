SELECT *, regexp_extract(file_name, '[^/]*$') AS name, CASE
    WHEN coalesce(name, '') = '' THEN 'bad_name'
    WHEN lower(name) NOT LIKE '%.csv' THEN 'not_csv'
    WHEN size_bytes > 104857600 THEN 'too_large' END AS error
FROM bronze_uploads
