SELECT row_number() OVER (ORDER BY min(line_no)) AS priority_sk, code,
    arg_min(label, line_no) FILTER (label <> '') AS label
FROM raw_policy_priorities
WHERE code <> ''
GROUP BY code
