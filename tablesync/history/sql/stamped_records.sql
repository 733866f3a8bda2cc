-- The last record of each id and stamp in the change feed.
SELECT * REPLACE (coalesce(domain_names, []) AS domain_names, coalesce(tags, []) AS tags)
FROM org_changes
WHERE id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY record_no DESC) = 1
