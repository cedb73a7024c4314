SELECT program_code, year, count(*) AS projects, sum(amount) AS funding,
    sum(amount / codes) AS funding_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY project_id) AS codes
    FROM project_grants LEFT JOIN project_programs USING (project_id)
)
GROUP BY ALL
