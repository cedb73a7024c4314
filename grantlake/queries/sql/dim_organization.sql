SELECT row_number() OVER (ORDER BY line_no) AS org_sk, organisation_id, name, short_name, country,
    vat_number, street, post_code, city, organization_url, nuts_code, geolocation
FROM silver_org_info
