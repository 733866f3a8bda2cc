SELECT id, name,
    (SELECT count(*) FROM org_memberships WHERE organization_id = org.id) AS memberships,
    (SELECT count(DISTINCT user_id) FROM org_memberships WHERE organization_id = org.id) AS users,
    (SELECT count(DISTINCT user_id) FROM org_memberships WHERE organization_id = org.id AND view_tickets)
        AS ticket_viewers,
    coalesce((SELECT list_sort(list(DISTINCT nombre_atributo)) FROM org_extra_fields
        WHERE id = org.id AND valor_atributo != 'None'), []) AS attribute_names,
    greatest(updated_at, (SELECT max(updated_at) FROM org_memberships WHERE organization_id = org.id))
        AS last_changed_at
FROM organizations AS org
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST) = 1
