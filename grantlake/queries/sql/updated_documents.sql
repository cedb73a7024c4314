SELECT u.project_id::BIGINT::VARCHAR AS id, u.project_id::BIGINT AS project_id,
    coalesce(title, '') AS title, coalesce(abstract, '') AS abstract, country,
    year(start_date)::INTEGER AS year, update_id, modified_at
FROM cleaned_updates AS u
WHERE regexp_full_match(u.project_id, '[+-]?\d{1,18}')
QUALIFY row_number() OVER (PARTITION BY u.project_id::BIGINT ORDER BY modified_at DESC, update_id) = 1
