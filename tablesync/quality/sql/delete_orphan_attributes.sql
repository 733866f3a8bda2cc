SELECT *
FROM org_extra_fields AS attribute
WHERE id IS NULL
    OR EXISTS (SELECT * FROM organizations WHERE id = attribute.id)
    OR EXISTS (SELECT * FROM org_changes WHERE id = attribute.id)
    OR (SELECT count(id) FROM organizations) = 0
