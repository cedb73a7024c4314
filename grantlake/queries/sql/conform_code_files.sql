WITH chosen AS (
    SELECT upload_id, record_no, header, cells,
        list_filter(['projectID', 'id', 'projectId'], lambda c: list_contains(header, c))[1] AS key_column,
        list_filter(
            CASE name WHEN 'topics.csv' THEN ['topicCode', 'topic'] ELSE ['legalBasis'] END || ['code', 'id'],
            lambda c: list_contains(header, c) AND c <> key_column)[1] AS code_column,
        list_filter(
            CASE name WHEN 'topics.csv' THEN ['topicName'] ELSE [] END
                || ['name', 'title', 'label', 'description'],
            lambda c: list_contains(header, c))[1] AS label_column
    FROM csv_kept_records JOIN checked_uploads USING (upload_id)
    WHERE name IN ('topics.csv', 'legalBasis.csv')
), records AS (
    SELECT upload_id, record_no, cells[list_position(header, key_column)] AS id,
        cells[list_position(header, code_column)] AS code,
        CASE WHEN label_column IS NOT NULL THEN cells[list_position(header, label_column)] END AS label
    FROM chosen WHERE code_column IS NOT NULL
), ids AS (
    SELECT upload_id, code, row_number() OVER (PARTITION BY upload_id ORDER BY min(record_no)) AS code_id
    FROM records WHERE code IS NOT NULL GROUP BY upload_id, code
)
SELECT DISTINCT upload_id, $trim(id) AS project_id, code_id, code, label
FROM records JOIN ids USING (upload_id, code)
WHERE id IS NOT NULL
