WITH hits AS (
    SELECT request_id, rank, project_id, similarity
    FROM vector_search JOIN valid_requests USING (request_id) WHERE vector_only
    UNION ALL
    SELECT request_id, rank, project_id, similarity
    FROM hybrid_search JOIN valid_requests USING (request_id) WHERE NOT vector_only
), marked AS (
    SELECT request_id, project_id, map_from_entries(list((field, snippet) ORDER BY field DESC)) AS snippets
    FROM search_highlights GROUP BY ALL
)
SELECT request_id, rank, id, project_id, title, abstract, country, year, similarity,
    coalesce(snippets, map()) AS highlights
FROM hits JOIN search_documents USING (project_id) LEFT JOIN marked USING (request_id, project_id)
