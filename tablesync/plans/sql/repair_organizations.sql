SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM organizations
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC, name DESC, domain_names DESC, created_at DESC, details DESC, notes DESC, group_id DESC,
        shared_tickets DESC, shared_comments DESC, tags DESC, external_id DESC, url DESC) = 1
