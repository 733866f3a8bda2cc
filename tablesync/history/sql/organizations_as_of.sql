SELECT * REPLACE (coalesce(domain_names, []) AS domain_names, coalesce(tags, []) AS tags)
FROM (
    SELECT * FROM organizations
    UNION ALL BY NAME
    SELECT * EXCLUDE (run_date, fetched_at, organization_fields) FROM org_changes)
WHERE id IS NOT NULL AND updated_at <= TIMESTAMPTZ '2025-03-15 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC, record_no DESC, name DESC, domain_names DESC, created_at DESC, details DESC, notes DESC,
        group_id DESC, shared_tickets DESC, shared_comments DESC, tags DESC, external_id DESC, url DESC) = 1
