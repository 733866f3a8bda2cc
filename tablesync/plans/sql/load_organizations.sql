WITH winners AS (
    SELECT * EXCLUDE (record_no, run_date, fetched_at, organization_fields)
        REPLACE (coalesce(domain_names, []) AS domain_names, coalesce(tags, []) AS tags)
    FROM org_changes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, updated_at DESC NULLS LAST, record_no DESC) = 1
)
SELECT winners.* FROM winners LEFT JOIN organizations USING (id)
UNION ALL
SELECT * FROM organizations ANTI JOIN winners USING (id)
