WITH files AS (
    SELECT upload_id,
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*(?:\n|$)') AS lines
    FROM bronze_uploads
), lines AS (
    SELECT upload_id, place, regexp_replace(line, '\r?\n$', '') AS line
    FROM (SELECT upload_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM files)
), delimited AS (
    SELECT upload_id, line, row_number() OVER in_file AS place,
        CASE WHEN regexp_replace(first(line) OVER in_file, '"[^"]*"', '', 'g') LIKE '%;%'
            THEN ';' ELSE ',' END AS delimiter
    FROM lines WHERE line <> ''
    WINDOW in_file AS (PARTITION BY upload_id ORDER BY lines.place)
), split AS (
    SELECT upload_id, place, delimiter, list_transform(
        regexp_extract_all(line || delimiter, '((?:"[^"]*"|[^"' || delimiter || '])*)' || delimiter, 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS cells
    FROM delimited
)
SELECT *, first(cells) OVER (PARTITION BY upload_id ORDER BY place) AS header FROM split
