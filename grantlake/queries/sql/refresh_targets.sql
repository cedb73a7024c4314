WITH effects (name, layer, tables) AS (
    VALUES ('project.csv', 'silver', ['project']),
        ('organization.csv', 'silver', ['organizations_info', 'organizations_project']),
        ('topics.csv', 'silver', ['topics']),
        ('legalBasis.csv', 'silver', ['legalBasis']),
        ('policyPriorities.csv', 'silver', ['policyPriorities']),
        ('euroSciVoc.csv', 'silver', ['euroSciVoc']),
        ('webItem.csv', 'silver', ['webItem']),
        ('webLink.csv', 'silver', ['webLink']),
        ('project.csv', 'gold',
            ['dim_project', 'fact_funding', 'dim_time', 'dim_status', 'bridge_project_status']),
        ('organization.csv', 'gold', ['dim_organization', 'fact_funding', 'dim_country']),
        ('topics.csv', 'gold', ['dim_topic', 'bridge_project_topic']),
        ('legalBasis.csv', 'gold', ['dim_program', 'bridge_project_program']),
        ('project.csv', 'search', ['project_search'])
)
SELECT folder_id, layer, table_name, list(name ORDER BY name) AS sources
FROM changed_files JOIN (SELECT name, layer, unnest(tables) AS table_name FROM effects) USING (name)
GROUP BY ALL
