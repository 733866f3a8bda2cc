-- uses: attribute_values, dedupe_latest_org_record
SELECT id, nombre_atributo, valor_atributo
FROM dedupe_latest_org_record JOIN attribute_values USING (organization_fields)
UNION ALL
SELECT * FROM org_extra_fields ANTI JOIN dedupe_latest_org_record USING (id)
