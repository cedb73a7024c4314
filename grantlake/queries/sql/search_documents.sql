SELECT * EXCLUDE (joined), $trim(joined) AS search_text
FROM (
    SELECT p.project_id::BIGINT::VARCHAR AS id, p.project_id::BIGINT AS project_id,
        coalesce(p.title, '') AS title, coalesce(p.abstract, '') AS abstract, country,
        year(start_date)::INTEGER AS year, concat(p.title, ' ', p.abstract) AS joined
    FROM silver_project AS p
    WHERE regexp_full_match(p.project_id, '[+-]?\d{1,18}')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY p.project_id::BIGINT)
)
