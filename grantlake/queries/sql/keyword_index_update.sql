WITH later AS (
    SELECT term, count(DISTINCT id) AS documents, count(*) AS occurrences
    FROM (SELECT id, unnest($tokens(title) || $tokens(abstract)) AS term FROM search_upsert)
    GROUP BY term
)
SELECT term, coalesce(doc_count, 0) AS docs_before, coalesce(documents, 0) AS docs_after,
    coalesce(occurrences, 0) AS occurrences_after
FROM (SELECT DISTINCT term, doc_count FROM keyword_postings) FULL JOIN later USING (term)
