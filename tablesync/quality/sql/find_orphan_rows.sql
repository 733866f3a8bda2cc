WITH mentions AS (
    SELECT 'org_memberships' AS table_name, organization_id FROM org_memberships
    UNION ALL
    SELECT 'org_extra_fields', id FROM org_extra_fields
)
SELECT table_name, organization_id, count(*) AS orphan_rows,
    (SELECT min(run_date) FROM org_changes WHERE id = organization_id) AS first_feed_run
FROM mentions
WHERE organization_id IS NOT NULL AND NOT EXISTS (SELECT * FROM organizations WHERE id = organization_id)
GROUP BY table_name, organization_id
