SELECT topic_id AS topic_sk, topic AS code, arg_min(title, line_no) FILTER (title <> '') AS label
FROM raw_topics JOIN dim_topic ON topic = topic_code
GROUP BY ALL
