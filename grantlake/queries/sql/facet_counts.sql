WITH matches AS (
    SELECT request_id, id, country, year FROM passing_documents WHERE vector_only
    UNION
    SELECT request_id, id, country, year FROM matched_postings
)
SELECT *, count(*) AS matches
FROM (
    SELECT request_id, unnest(['country', 'year']) AS facet, unnest([country, year::VARCHAR]) AS value
    FROM matches
)
WHERE value IS NOT NULL
GROUP BY ALL
