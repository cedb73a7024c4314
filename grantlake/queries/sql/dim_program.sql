WITH records AS (
    SELECT line_no, $cell(legal_basis) AS code, $cell(title) AS label FROM raw_legal_basis
), ids AS (
    SELECT code, row_number() OVER (ORDER BY min(line_no)) AS id
    FROM records WHERE code IS NOT NULL GROUP BY code
)
SELECT DISTINCT coalesce(id, 0) AS program_id, code AS program_code, label AS program_name
FROM records LEFT JOIN ids USING (code)
