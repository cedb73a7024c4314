SELECT request_id, v.k IS NOT NULL AS valid, v.k,
    CASE WHEN v.k IS NOT NULL THEN count(id) END AS candidates
FROM search_requests
LEFT JOIN valid_requests AS v USING (request_id)
LEFT JOIN passing_documents USING (request_id)
GROUP BY request_id, v.k
