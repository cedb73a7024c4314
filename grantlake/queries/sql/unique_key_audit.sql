SELECT *, count(*) AS occurrences
FROM (
    SELECT 'dim_organization' AS table_name, 'org_sk' AS column_name, org_sk::VARCHAR AS key_value
    FROM dim_organization
    UNION ALL SELECT 'dim_organization', 'organisation_id', organisation_id FROM dim_organization
    UNION ALL SELECT 'dim_time', 'date_key', date_key::VARCHAR FROM dim_time
    UNION ALL SELECT 'dim_country', 'country_key', country_key FROM dim_country
    UNION ALL SELECT 'dim_program', 'program_id', program_id::VARCHAR FROM dim_program
    UNION ALL SELECT 'dim_topic', 'topic_id', topic_id::VARCHAR FROM dim_topic
    UNION ALL SELECT 'dim_status', 'status_id', status_id::VARCHAR FROM dim_status
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
