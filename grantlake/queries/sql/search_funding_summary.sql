SELECT request_id, count(DISTINCT id) AS projects, count(DISTINCT organisation_id) AS organisations,
    count(DISTINCT country_key) AS countries, coalesce(sum(ec_contribution), 0) AS funding
FROM valid_requests
LEFT JOIN (
    SELECT request_id, id FROM matched_postings GROUP BY request_id, id HAVING count(*) = max(wanted)
) USING (request_id)
LEFT JOIN fact_funding_once ON project_id = id
GROUP BY request_id
