SELECT folder_id, name,
    last(u.upload_id ORDER BY received_at, u.upload_id) FILTER (kept > 0) AS upload_id,
    coalesce(last(kept ORDER BY received_at, u.upload_id) FILTER (kept > 0), 0) AS row_count,
    count(*) FILTER (kept = 0) AS skips, last(kept ORDER BY received_at, u.upload_id) = 0 AS stale
FROM checked_uploads AS u JOIN csv_file_report USING (upload_id)
WHERE error IS NULL AND name IN ('project.csv', 'organization.csv', 'topics.csv', 'legalBasis.csv',
    'policyPriorities.csv', 'euroSciVoc.csv', 'webItem.csv', 'webLink.csv')
GROUP BY folder_id, name
