WITH cells AS (
    SELECT 'raw_project' AS table_name, line_no,
        unnest(['start_date', 'end_date', 'total_cost', 'ec_max_contribution']) AS column_name,
        unnest([start_date, end_date, total_cost, ec_max_contribution]) AS cell
    FROM raw_project
    UNION ALL
    SELECT 'raw_organization', line_no,
        unnest(['ec_contribution', 'net_ec_contribution', 'total_cost']),
        unnest([ec_contribution, net_ec_contribution, total_cost])
    FROM raw_organization
), judged AS (
    SELECT *, CASE
        WHEN $cell(cell) IS NULL THEN 'missing'
        WHEN column_name LIKE '%date' AND $date(cell) IS NOT NULL THEN 'parsed'
        WHEN column_name NOT LIKE '%date' AND $amount(cell) IS NOT NULL THEN 'parsed'
        ELSE 'lost' END AS fate
    FROM cells
)
SELECT table_name, column_name, count(*) FILTER (fate = 'missing') AS missing,
    count(*) FILTER (fate = 'parsed') AS parsed, count(*) FILTER (fate = 'lost') AS lost,
    arg_min(cell, line_no) FILTER (fate = 'lost') AS first_lost
FROM (
    SELECT 'raw_project' AS table_name,
        unnest(['start_date', 'end_date', 'total_cost', 'ec_max_contribution']) AS column_name
    UNION ALL
    SELECT 'raw_organization', unnest(['ec_contribution', 'net_ec_contribution', 'total_cost'])
)
LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL
