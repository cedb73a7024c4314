WITH records AS (
    SELECT * EXCLUDE (update_id, modified_at), modified_at AS valid_from FROM cleaned_updates
    QUALIFY row_number() OVER (PARTITION BY project_id, modified_at ORDER BY update_id) = 1
    UNION ALL BY NAME
    SELECT * EXCLUDE (duration_days, year) FROM dim_project
), opening AS (
    SELECT *, struct_pack(acronym, title, abstract, start_date, end_date, total_cost,
        ec_max_contribution, country, status) AS compared
    FROM records WHERE project_id IS NOT NULL
    QUALIFY compared IS DISTINCT FROM lag(compared) OVER (
        PARTITION BY project_id ORDER BY valid_from NULLS FIRST)
)
SELECT project_id, (row_number() OVER in_time)::INT AS version, valid_from,
    lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current, compared.*
FROM opening
WINDOW in_time AS (PARTITION BY project_id ORDER BY valid_from NULLS FIRST)
