WITH widths (table_name, width) AS (
    VALUES ('dim_project', 12), ('dim_organization', 12), ('fact_funding', 6), ('dim_time', 8),
        ('dim_program', 3), ('dim_topic', 3)
)
SELECT table_name, row_count,
    CASE WHEN row_count > 0 THEN 60000 // coalesce(width, 2) END AS batch_rows,
    CASE WHEN row_count > 0 THEN 'OK' ELSE 'SKIPPED' END AS status
FROM silver_to_gold LEFT JOIN widths USING (table_name)
