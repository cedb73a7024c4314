SELECT * EXCLUDE (update_id, modified_at),
    CASE WHEN id IN (SELECT id FROM search_documents) THEN 'replaced' ELSE 'inserted' END AS action
FROM updated_documents
UNION ALL
SELECT * EXCLUDE (search_text), 'kept' FROM search_documents ANTI JOIN updated_documents USING (id)
