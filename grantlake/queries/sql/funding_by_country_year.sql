SELECT ['country_year', 'country', 'year', 'total'][grouping(country_key, year) + 1] AS level,
    country_key, year, count(DISTINCT project_id) AS projects,
    count(DISTINCT organisation_id) AS organisations, sum(ec_contribution) AS funding,
    sum(net_ec_contribution) AS net_funding
FROM fact_funding_once
GROUP BY CUBE (country_key, year)
