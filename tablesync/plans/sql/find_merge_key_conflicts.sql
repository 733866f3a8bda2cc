SELECT run_date, id, count(*) AS records,
    count(DISTINCT row(
        name, coalesce(domain_names, []), created_at, updated_at, details, notes, group_id, shared_tickets,
        shared_comments, coalesce(tags, []), external_id, url)) AS versions,
    min(record_no) AS first_record_no,
    max(record_no) AS last_record_no,
    (SELECT count(*) FROM organizations WHERE organizations.id = org_changes.id) AS stored_rows
FROM org_changes
WHERE id IS NOT NULL
GROUP BY run_date, id
HAVING count(*) > 1
