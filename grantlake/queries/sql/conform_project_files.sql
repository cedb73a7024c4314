WITH records AS (
    SELECT upload_id, record_no, map(list(heading ORDER BY place), list(CASE
        WHEN heading IN ('startDate', 'endDate') THEN ($date(cell))::VARCHAR
        WHEN heading IN ('totalCost', 'ecMaxContribution') THEN ($amount(cell) + 0)::VARCHAR
        WHEN heading IN ('projectID', 'id') THEN $trim(cell)
        ELSE cell END ORDER BY place)) AS fields
    FROM csv_named_cells
    WHERE place <= coalesce(list_position(header, 'keywords'), place)
    GROUP BY ALL
), typed AS (
    SELECT upload_id, record_no,
        CASE WHEN map_contains(fields, 'projectID') THEN fields['projectID'] ELSE fields['id'] END AS project_id,
        fields['title'] AS title, fields['status'] AS status,
        fields['startDate']::TIMESTAMP AS start_date, fields['endDate']::TIMESTAMP AS end_date,
        floor(date_diff('second', start_date, end_date) / 86400)::INTEGER AS duration_days,
        fields['totalCost']::DOUBLE AS total_cost,
        CASE WHEN NOT map_contains(fields, 'year') THEN year(start_date)::INTEGER
            WHEN regexp_full_match(fields['year'], '\d{1,4}') THEN fields['year']::INTEGER END AS year,
        CASE WHEN NOT list_has_any(map_keys(fields), ['projectID', 'id']) THEN fields END AS whole
    FROM csv_scan JOIN checked_uploads USING (upload_id) LEFT JOIN records USING (upload_id, record_no)
    WHERE name = 'project.csv'
)
SELECT * EXCLUDE (whole) FROM typed
QUALIFY record_no = min(record_no) OVER (PARTITION BY upload_id, project_id, whole)
