WITH named AS (
    SELECT *, CASE WHEN heading = 'projectId' AND NOT list_contains(header, 'projectID')
            THEN 'projectID' ELSE heading END AS published,
        list_position(['organisationID', 'vatNumber', 'name', 'shortName', 'street', 'postCode',
            'city', 'country', 'nutsCode', 'geolocation', 'organizationURL'], heading) AS attribute
    FROM csv_named_cells WHERE file = 'organization.csv'
), assigned AS (
    SELECT *, 'organizations_info' AS table_name, attribute AS turn FROM named WHERE attribute > 0
    UNION ALL
    SELECT *, 'organizations_project', place FROM named WHERE coalesce(attribute, 1) = 1
), records AS (
    SELECT upload_id, table_name, record_no, list(published ORDER BY turn) AS column_names, list(CASE
        WHEN published IN ('organisationID', 'country', 'projectID') THEN $trim(cell)
        WHEN published IN ('ecContribution', 'netEcContribution', 'totalCost')
            THEN ($amount(cell) + 0)::VARCHAR
        ELSE cell END ORDER BY turn) AS cleaned
    FROM assigned GROUP BY ALL
)
SELECT upload_id, table_name, column_names, count(DISTINCT cleaned) AS row_count
FROM records GROUP BY ALL
