SELECT request_id, list_distinct($tokens(q)) AS terms, coalesce(r.k, 5) AS k,
    coalesce(vector_only, false) AS vector_only, $cell(country) AS in_country, year_min, year_max,
    embedding AS target
FROM search_requests AS r
WHERE q IS NOT NULL AND coalesce(r.k, 5) BETWEEN 1 AND 50
    AND coalesce(year_min, 0) >= 0 AND coalesce(year_max, 0) >= 0
