SELECT *
FROM (SELECT request_id, len(terms) AS wanted, unnest(terms) AS term FROM valid_requests)
JOIN keyword_postings USING (term)
JOIN passing_documents USING (request_id, project_id)
