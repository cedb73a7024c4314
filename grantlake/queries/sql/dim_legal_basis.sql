SELECT program_id AS legal_sk, legal_basis AS code,
    arg_min(title, line_no) FILTER (title <> '') AS label
FROM raw_legal_basis JOIN dim_program ON legal_basis = program_code
GROUP BY ALL
