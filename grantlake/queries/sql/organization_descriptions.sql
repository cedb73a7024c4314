SELECT min(line_no) AS line_no, $trim(organisation_id) AS organisation_id,
    $cell(vat_number) AS vat_number, $cell(name) AS name, $cell(short_name) AS short_name,
    $cell(street) AS street, $cell(post_code) AS post_code, $cell(city) AS city,
    $trim(country) AS country, $cell(nuts_code) AS nuts_code, $cell(geolocation) AS geolocation,
    $cell(organization_url) AS organization_url, count(*) AS records
FROM raw_organization
GROUP BY ALL
