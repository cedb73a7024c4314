SELECT *, floor(date_diff('second', start_date, end_date) / 86400)::INTEGER AS duration_days
FROM (
    SELECT line_no, $trim(id) AS project_id, $cell(acronym) AS acronym, $cell(status) AS status,
        $cell(title) AS title, $cell(abstract) AS abstract, $cell(country) AS country,
        $date(start_date) AS start_date, $date(end_date) AS end_date,
        $amount(total_cost) AS total_cost, $amount(ec_max_contribution) AS ec_max_contribution,
        $cell(funding_scheme) AS funding_scheme, $cell(keywords) AS keywords
    FROM raw_project
)
QUALIFY line_no = min(line_no) OVER (PARTITION BY project_id)
