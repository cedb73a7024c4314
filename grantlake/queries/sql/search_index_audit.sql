SELECT id, CASE
    WHEN project_id IS NULL THEN 'no_document'
    WHEN embedding IS NULL THEN 'no_vector'
    WHEN len(embedding) <> 384 THEN 'wrong_width'
    WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 384 THEN 'not_finite'
    WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero' END AS problem,
    len(embedding)::INTEGER AS dims
FROM search_documents FULL JOIN project_vectors USING (id)
WHERE problem IS NOT NULL
