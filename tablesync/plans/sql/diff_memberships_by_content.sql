-- uses: newest_listing
SELECT id,
    list_filter([
        if(a.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL),
        if(a.organization_id IS DISTINCT FROM b.organization_id, 'organization_id', NULL),
        if(a.is_default IS DISTINCT FROM b.is_default, 'is_default', NULL),
        if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL),
        if(a.organization_name IS DISTINCT FROM b.organization_name, 'organization_name', NULL),
        if(a.view_tickets IS DISTINCT FROM b.view_tickets, 'view_tickets', NULL),
        if(a.url IS DISTINCT FROM b.url, 'url', NULL)], lambda name: name IS NOT NULL) AS changed_columns,
    coalesce(a.updated_at = b.updated_at, false) AS silent
FROM org_memberships AS a JOIN newest_listing AS b USING (id)
WHERE len(changed_columns) > 0
