WITH current_names AS (
    SELECT id AS organization_id, name AS new_name
    FROM organizations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST) = 1
)
SELECT id, organization_id, organization_name AS old_name, new_name
FROM org_memberships JOIN current_names USING (organization_id)
WHERE new_name IS NOT NULL AND organization_name IS DISTINCT FROM new_name
