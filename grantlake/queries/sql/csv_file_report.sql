SELECT upload_id, any_value(delimiter) AS delimiter,
    coalesce(any_value(list_filter(header, lambda name, i:
        NOT starts_with(name, 'Unnamed') AND list_position(header, name) = i)), []) AS column_names,
    count(*) FILTER (place > 1 AND len(cells) <= len(header)) AS kept,
    count(*) FILTER (place > 1 AND len(cells) < len(header)) AS padded,
    count(*) FILTER (place > 1 AND len(cells) > len(header)) AS skipped
FROM bronze_uploads LEFT JOIN csv_lines USING (upload_id)
GROUP BY upload_id
