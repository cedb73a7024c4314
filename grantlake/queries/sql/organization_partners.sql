SELECT a.organisation_id, row_number() OVER (
        PARTITION BY a.organisation_id ORDER BY count(*) DESC, b.organisation_id
    )::INTEGER AS rank,
    b.organisation_id AS partner_id, count(*) AS shared_projects
FROM memberships AS a
JOIN memberships AS b ON a.project_id = b.project_id AND a.organisation_id <> b.organisation_id
GROUP BY a.organisation_id, b.organisation_id
QUALIFY rank <= 5
