WITH cells AS (
    SELECT line_no, unnest([1, 2]) AS place, unnest([start_date, end_date]) AS day,
        unnest([total_cost, ec_max_contribution]) AS money
    FROM raw_project
), rewritten AS (
    SELECT *, regexp_replace(day, '^ *(\d\d)/(\d\d)/(\d{4}) *$', '\3-\2-\1') AS iso_day,
        regexp_replace(money, '^ *([+-]?\d+),(\d+) *$', '\1.\2') AS point_money
    FROM cells
)
SELECT line_no,
    max($date(iso_day)) FILTER (place = 1) AS start_date,
    max($date(iso_day)) FILTER (place = 2) AS end_date,
    max($amount(point_money)) FILTER (place = 1) AS total_cost,
    max($amount(point_money)) FILTER (place = 2) AS ec_max_contribution,
    (count($date(iso_day)) - count($date(day))
        + count($amount(point_money)) - count($amount(money)))::INTEGER AS recovered
FROM rewritten
GROUP BY line_no
