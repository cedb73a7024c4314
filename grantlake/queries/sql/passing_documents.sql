SELECT request_id, k, vector_only, id, project_id, country, year
FROM valid_requests JOIN search_documents ON (in_country IS NULL OR country = in_country)
    AND (year_min IS NULL OR year >= year_min) AND (year_max IS NULL OR year <= year_max)
