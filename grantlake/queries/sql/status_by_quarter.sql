WITH dated AS (SELECT * FROM dim_project WHERE end_date >= start_date),
quarters AS (
    SELECT DISTINCT status, date_trunc('quarter', unnest([start_date, end_date])) AS first_day FROM dated
)
SELECT q.status, year(first_day)::INTEGER AS year, quarter(first_day)::INTEGER AS quarter,
    count(*) FILTER (date_trunc('quarter', start_date) = first_day) AS started,
    count(*) FILTER (date_trunc('quarter', end_date) = first_day) AS ended,
    count(*) FILTER (
        date_trunc('quarter', start_date) <= first_day AND date_trunc('quarter', end_date) > first_day
    ) AS running,
    avg(duration_days) FILTER (date_trunc('quarter', start_date) = first_day) AS mean_duration_days
FROM quarters AS q JOIN dated AS p ON p.status IS NOT DISTINCT FROM q.status
GROUP BY q.status, first_day
