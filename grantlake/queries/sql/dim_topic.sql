WITH records AS (SELECT line_no, $cell(topic) AS code, $cell(title) AS label FROM raw_topics),
ids AS (
    SELECT code, row_number() OVER (ORDER BY min(line_no)) AS id
    FROM records WHERE code IS NOT NULL GROUP BY code
)
SELECT DISTINCT coalesce(id, 0) AS topic_id, code AS topic_code, label AS topic_name
FROM records LEFT JOIN ids USING (code)
