WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY organisation_id) AS projects,
        count(*) OVER (PARTITION BY project_id) AS members,
        count(DISTINCT organisation_id) OVER () AS total
    FROM memberships
), scores (step, organisation_id, projects, score) AS (
    SELECT DISTINCT 0, organisation_id, projects, 1 / total FROM links
    UNION ALL
    SELECT step + 1, organisation_id, projects, 0.15 / total + 0.85 * sum(received / members)
    FROM (
        SELECT step, project_id, sum(score / scores.projects) AS received
        FROM scores JOIN links USING (organisation_id) WHERE step < 10 GROUP BY ALL
    ) JOIN links USING (project_id)
    GROUP BY step, organisation_id, projects, total
)
SELECT organisation_id, projects, score FROM scores WHERE step = 10
