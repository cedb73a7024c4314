WITH calls (call_no, in_country, in_year) AS (
    VALUES (1, 'DE', 2023), (2, 'AR', NULL), (3, NULL, 2023), (4, NULL, 0)
)
SELECT call_no, project_id, title, program, year,
    list_sort(list_distinct(list(country))) AS countries
FROM star_join
JOIN calls ON (in_country IS NULL OR country = in_country) AND (in_year IS NULL OR year = in_year)
GROUP BY call_no, project_id, title, program, year
QUALIFY row_number() OVER (
    PARTITION BY call_no ORDER BY year DESC NULLS LAST, project_id NULLS LAST, program NULLS LAST
) <= 1000
