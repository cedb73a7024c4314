WITH RECURSIVE holders AS (
    SELECT DISTINCT organisation_id, upper(regexp_replace(vat_number, '[^A-Za-z0-9]', '', 'g')) AS vat
    FROM dim_organization WHERE organisation_id IS NOT NULL
), reached (organisation_id, other) AS (
    SELECT organisation_id, organisation_id FROM holders
    UNION
    SELECT r.organisation_id, b.organisation_id
    FROM reached AS r
    JOIN holders AS a ON a.organisation_id = r.other
    JOIN holders AS b ON b.vat = a.vat AND regexp_matches(a.vat, '\d')
)
SELECT organisation_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
