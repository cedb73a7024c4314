SELECT DISTINCT $trim(t.project_id) AS project_id, topic_id
FROM raw_topics AS t JOIN dim_topic ON topic = topic_code
WHERE t.project_id <> ''
