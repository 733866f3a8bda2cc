SELECT id, updated_at, record_no, run_date, name, organization_fields
FROM org_changes
WHERE id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY record_no) = 1
