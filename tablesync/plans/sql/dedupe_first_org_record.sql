SELECT run_date, id, record_no, name, updated_at, organization_fields, count(*) OVER same_id AS copies
FROM org_changes
WHERE id IS NOT NULL
WINDOW same_id AS (PARTITION BY run_date, id)
QUALIFY record_no = min(record_no) OVER same_id
