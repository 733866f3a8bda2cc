-- uses: attribute_values, dedupe_latest_org_record
WITH delivered AS (
    SELECT id, nombre_atributo, valor_atributo AS new_value
    FROM dedupe_latest_org_record JOIN attribute_values USING (organization_fields)
), held AS (
    SELECT * FROM org_extra_fields SEMI JOIN dedupe_latest_org_record USING (id)
)
SELECT id, nombre_atributo,
    CASE WHEN max(valor_atributo) IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS op,
    max(valor_atributo) AS old_value,
    new_value
FROM held FULL JOIN delivered USING (id, nombre_atributo)
WHERE valor_atributo IS DISTINCT FROM new_value
GROUP BY id, nombre_atributo, new_value
