WITH corpus AS (
    SELECT count(*) AS size, avg(len($tokens(search_text))) AS mean FROM search_documents
), scored AS (
    SELECT request_id, k, project_id, round(sum(
        ln(1 + (size - doc_count + 0.5) / (doc_count + 0.5)) * term_count * 2.2
            / (term_count + 1.2 * (0.25 + 0.75 * doc_length / mean))), 6) AS score
    FROM matched_postings, corpus
    GROUP BY ALL
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY score DESC, project_id)::INTEGER AS rank,
    project_id, score
FROM scored
QUALIFY rank <= k
