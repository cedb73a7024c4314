WITH fields AS (
    SELECT request_id, project_id, terms, unnest(['title', 'abstract']) AS field,
        regexp_extract_all(unnest([title, abstract]), '[\pL\pN]+|[^\pL\pN]+') AS pieces
    FROM hybrid_search JOIN valid_requests USING (request_id) JOIN search_documents USING (project_id)
    WHERE NOT vector_only
), pieces AS (
    SELECT *, regexp_matches(piece, '[\pL\pN]') AS is_word, list_contains(terms, lower(piece)) AS is_match
    FROM (
        SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
        FROM fields
    )
), shown AS (
    SELECT * FROM pieces
    WINDOW whole AS (PARTITION BY request_id, project_id, field)
    QUALIFY bool_or(is_match) OVER whole AND (
        count(*) FILTER (is_word) OVER whole < 30
        OR abs(place - min(place) FILTER (is_match) OVER whole) <= 16 AND place
            BETWEEN min(place) FILTER (is_word) OVER whole AND max(place) FILTER (is_word) OVER whole)
)
SELECT request_id, project_id, field, string_agg(
    CASE WHEN is_match THEN '<mark>' || piece || '</mark>' ELSE piece END, '' ORDER BY place) AS snippet
FROM shown
GROUP BY ALL
