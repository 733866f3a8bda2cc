SELECT id, name, coalesce(domain_names, []) AS domain_names, created_at, updated_at, details, notes, group_id,
    shared_tickets, shared_comments, coalesce(tags, []) AS tags, external_id, url, organization_fields, record_no,
    run_date
FROM org_changes
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
