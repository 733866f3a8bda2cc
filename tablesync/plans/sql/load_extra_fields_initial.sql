-- uses: flatten_extra_fields
SELECT id, nombre_atributo, valor_atributo
FROM flatten_extra_fields
WHERE record_no IN (SELECT min(record_no) FROM org_changes WHERE id IS NOT NULL GROUP BY id)
