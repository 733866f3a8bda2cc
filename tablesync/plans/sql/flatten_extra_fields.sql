-- uses: attribute_values
SELECT record_no, id, nombre_atributo, valor_atributo
FROM org_changes JOIN attribute_values USING (organization_fields)
