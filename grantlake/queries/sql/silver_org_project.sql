SELECT min(line_no) AS line_no, $trim(project_id) AS project_id,
    $trim(organisation_id) AS organisation_id, $cell(activity_type) AS activity_type,
    $cell(role) AS role, $amount(ec_contribution) AS ec_contribution,
    $amount(net_ec_contribution) AS net_ec_contribution, $amount(total_cost) AS total_cost
FROM raw_organization
GROUP BY ALL
