WITH candidates AS (
    SELECT request_id, project_id, v.rank AS by_vector, w.rank AS by_keyword
    FROM vector_search AS v FULL JOIN keyword_search AS w USING (request_id, project_id)
)
SELECT request_id, count(by_vector)::INTEGER AS vector_hits, count(by_keyword)::INTEGER AS keyword_hits,
    count(by_vector + by_keyword)::INTEGER AS shared_hits,
    shared_hits / nullif(count(project_id), 0) AS overlap,
    count(vector_rank)::INTEGER AS hybrid_vector_hits,
    count(keyword_rank)::INTEGER AS hybrid_keyword_hits
FROM valid_requests
LEFT JOIN candidates USING (request_id)
LEFT JOIN hybrid_search USING (request_id, project_id)
GROUP BY request_id
