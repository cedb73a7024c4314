WITH documents AS (
    SELECT id, embedding::DOUBLE[] AS b FROM project_vectors
    WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
), requests AS (
    SELECT request_id, target::DOUBLE[] AS a FROM valid_requests
    WHERE len(target) = 384 AND len(list_filter(target, lambda x: isfinite(x))) = 384
), scored AS (
    SELECT request_id, k, project_id, unnest(['cosine', 'l2', 'dotproduct']) AS metric,
        round_even(unnest([
            list_dot_product(a, b) / nullif(sqrt(list_dot_product(a, a) * list_dot_product(b, b)), 0),
            1 - list_distance(a, b),
            list_dot_product(a, b)
        ]), 6) AS similarity
    FROM passing_documents JOIN documents USING (id) JOIN requests USING (request_id)
)
SELECT request_id, metric, row_number() OVER (
        PARTITION BY request_id, metric ORDER BY similarity DESC, project_id
    )::INTEGER AS rank, project_id, similarity
FROM scored
WHERE similarity IS NOT NULL
QUALIFY rank <= k
