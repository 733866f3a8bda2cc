-- uses: attribute_values, dedupe_first_org_record
WITH delivered AS (
    SELECT id, nombre_atributo, valor_atributo
    FROM dedupe_first_org_record JOIN attribute_values USING (organization_fields)
    QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
)
SELECT * FROM delivered
UNION ALL
SELECT * FROM org_extra_fields ANTI JOIN delivered USING (id)
