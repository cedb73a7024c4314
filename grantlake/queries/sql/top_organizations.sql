SELECT country_key,
    row_number() OVER (PARTITION BY country_key ORDER BY funding DESC, organisation_id)::INTEGER AS rank,
    organisation_id, name, projects, funding,
    funding / nullif(round(sum(funding) OVER (PARTITION BY country_key), 2), 0) AS share
FROM (
    SELECT country_key, organisation_id, name, count(DISTINCT project_id) AS projects,
        round(coalesce(sum(ec_contribution), 0), 2) AS funding
    FROM fact_funding_once WHERE country_key IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
