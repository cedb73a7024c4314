WITH readings AS (
    SELECT folder_id, c.file[:-5] AS table_name, heading AS column_name, cell,
        (dense_rank() OVER (PARTITION BY upload_id ORDER BY place))::INT AS position,
        CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN try_cast(cell AS BIGINT) END AS whole,
        $amount(cell) AS amount,
        CASE WHEN lower(cell) IN ('true', 'false') THEN lower(cell) END AS truth
    FROM csv_named_cells AS c
    JOIN land_uploads USING (upload_id) JOIN bronze_uploads USING (upload_id)
    WHERE stored AND c.file LIKE '%.csv'
)
SELECT folder_id, table_name, column_name, position,
    CASE count(cell) WHEN 0 THEN 'string' WHEN count(whole) THEN 'bigint'
        WHEN count(amount) THEN 'double' WHEN count(truth) THEN 'boolean' ELSE 'string' END AS data_type,
    count(*) AS row_count, count(cell) AS filled,
    CASE data_type WHEN 'bigint' THEN count(DISTINCT whole) WHEN 'double' THEN count(DISTINCT amount)
        WHEN 'boolean' THEN count(DISTINCT truth) ELSE count(DISTINCT cell) END AS distinct_values,
    CASE WHEN data_type IN ('bigint', 'double') THEN min(amount) END AS minimum,
    CASE WHEN data_type IN ('bigint', 'double') THEN max(amount) END AS maximum
FROM readings GROUP BY folder_id, table_name, column_name, position
