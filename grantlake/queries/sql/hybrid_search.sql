WITH fused AS (
    SELECT request_id, project_id,
        round(coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + w.rank), 0), 9) AS score,
        v.rank AS vector_rank, w.rank AS keyword_rank, similarity
    FROM vector_search AS v FULL JOIN keyword_search AS w USING (request_id, project_id)
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY score DESC, project_id)::INTEGER AS rank,
    project_id, score, vector_rank, keyword_rank, similarity
FROM fused JOIN valid_requests USING (request_id)
QUALIFY rank <= k
