SELECT update_id, modified_at, $trim(id) AS project_id, $cell(acronym) AS acronym,
    $cell(title) AS title, $cell(abstract) AS abstract, $date(start_date) AS start_date,
    $date(end_date) AS end_date, $amount(total_cost) AS total_cost,
    $amount(ec_max_contribution) AS ec_max_contribution, $cell(country) AS country,
    $cell(status) AS status
FROM project_updates
