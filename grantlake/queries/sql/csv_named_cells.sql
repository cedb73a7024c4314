SELECT * FROM (
    SELECT upload_id, name AS file, record_no, header, generate_subscripts(header, 1) AS place,
        unnest(header) AS heading, unnest(cells) AS cell
    FROM csv_kept_records JOIN checked_uploads USING (upload_id)
)
WHERE NOT starts_with(heading, 'Unnamed') AND list_position(header, heading) = place
