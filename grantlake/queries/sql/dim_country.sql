SELECT DISTINCT $country_key(country) AS country_key, country
FROM dim_organization
WHERE country IS NOT NULL
