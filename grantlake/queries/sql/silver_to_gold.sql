SELECT 'dim_project' AS table_name, count(*) AS row_count FROM dim_project
UNION ALL SELECT 'dim_organization', count(*) FROM dim_organization
UNION ALL SELECT 'fact_funding', count(*) FROM fact_funding
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_program', count(*) FROM dim_program
UNION ALL SELECT 'bridge_project_program', count(*) FROM bridge_project_program
UNION ALL SELECT 'dim_topic', count(*) FROM dim_topic
UNION ALL SELECT 'bridge_project_topic', count(*) FROM bridge_project_topic
UNION ALL SELECT 'dim_status', count(*) FROM dim_status
UNION ALL SELECT 'bridge_project_status', count(*) FROM bridge_project_status
