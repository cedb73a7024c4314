SELECT project_id, title, program, year, list_sort(list_distinct(list(country))) AS countries
FROM star_join
GROUP BY ALL
