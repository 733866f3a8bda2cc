-- uses: sync_organizations, sync_extra_fields, sync_memberships
SELECT
    cell.group_id,
    cell.plan,
    count(DISTINCT cell.id) AS organizations,
    count(membership.id) AS memberships,
    count(DISTINCT membership.user_id) AS users,
    max(membership.updated_at) AS last_updated_at
FROM (
    SELECT DISTINCT organization.id, organization.group_id, attribute.valor_atributo AS plan
    FROM sync_organizations AS organization
    LEFT JOIN sync_extra_fields AS attribute ON attribute.id = organization.id AND attribute.nombre_atributo = 'plan'
    WHERE organization.id IS NOT NULL
) AS cell
LEFT JOIN sync_memberships AS membership ON membership.organization_id = cell.id
GROUP BY cell.group_id, cell.plan
