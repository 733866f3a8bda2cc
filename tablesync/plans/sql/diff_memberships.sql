-- uses: newest_listing
SELECT listed.id,
    CASE WHEN held.id IS NULL THEN 'insert' WHEN held.updated_at = listed.updated_at THEN 'unchanged' ELSE 'update' END
        AS op,
    listed.organization_id,
    held.updated_at AS old_updated_at,
    listed.updated_at AS new_updated_at
FROM newest_listing AS listed LEFT JOIN org_memberships AS held ON held.id = listed.id
UNION ALL
SELECT id, 'delete', organization_id, updated_at, NULL FROM org_memberships ANTI JOIN newest_listing USING (id)
