SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY place)::INTEGER AS record_no,
    list_resize(cells, len(header)) AS cells, header
FROM csv_lines
WHERE place > 1 AND len(csv_lines.cells) <= len(header)
