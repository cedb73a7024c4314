SELECT project_id, org_sk, organisation_id, name, $country_key(country) AS country_key, spellings,
    ec_contribution, net_ec_contribution, total_cost, year
FROM fact_funding
JOIN dim_organization USING (org_sk)
JOIN (
    SELECT min(org_sk) AS org_sk, count(*) AS spellings FROM dim_organization GROUP BY organisation_id
) USING (org_sk)
