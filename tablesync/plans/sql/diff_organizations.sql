-- uses: load_organizations
WITH merged AS (
    SELECT DISTINCT * FROM load_organizations SEMI JOIN org_changes USING (id)
), compared AS (
    SELECT id, count(*) AS stored_rows, list_filter([
        if(bool_or(a.name IS DISTINCT FROM b.name), 'name', NULL),
        if(bool_or(a.domain_names IS DISTINCT FROM b.domain_names), 'domain_names', NULL),
        if(bool_or(a.created_at IS DISTINCT FROM b.created_at), 'created_at', NULL),
        if(bool_or(a.updated_at IS DISTINCT FROM b.updated_at), 'updated_at', NULL),
        if(bool_or(a.details IS DISTINCT FROM b.details), 'details', NULL),
        if(bool_or(a.notes IS DISTINCT FROM b.notes), 'notes', NULL),
        if(bool_or(a.group_id IS DISTINCT FROM b.group_id), 'group_id', NULL),
        if(bool_or(a.shared_tickets IS DISTINCT FROM b.shared_tickets), 'shared_tickets', NULL),
        if(bool_or(a.shared_comments IS DISTINCT FROM b.shared_comments), 'shared_comments', NULL),
        if(bool_or(a.tags IS DISTINCT FROM b.tags), 'tags', NULL),
        if(bool_or(a.external_id IS DISTINCT FROM b.external_id), 'external_id', NULL),
        if(bool_or(a.url IS DISTINCT FROM b.url), 'url', NULL)], lambda name: name IS NOT NULL) AS differing
    FROM organizations AS a JOIN merged AS b USING (id)
    GROUP BY id
)
SELECT id,
    CASE WHEN differing IS NULL THEN 'insert' WHEN differing = [] THEN 'unchanged' ELSE 'update' END AS op,
    coalesce(differing, []) AS changed_columns,
    coalesce(stored_rows, 0) AS stored_rows
FROM merged LEFT JOIN compared USING (id)
