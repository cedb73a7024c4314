SELECT org_sk, organisation_id, name, activity_type, country
FROM dim_organization
JOIN (
    SELECT organisation_id, arg_min(activity_type, line_no) AS activity_type
    FROM silver_org_project GROUP BY organisation_id
) USING (organisation_id)
QUALIFY org_sk = min(org_sk) OVER (PARTITION BY organisation_id)
