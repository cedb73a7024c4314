SELECT term, project_id, count(*) AS term_count,
    (sum(count(*)) OVER (PARTITION BY project_id))::BIGINT AS doc_length,
    count(*) OVER (PARTITION BY term) AS doc_count
FROM (SELECT project_id, unnest($tokens(search_text)) AS term FROM search_documents)
GROUP BY term, project_id
