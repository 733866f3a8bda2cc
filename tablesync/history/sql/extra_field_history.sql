-- uses: stamped_records, attribute_values
WITH numbered AS (
    SELECT id, updated_at, organization_fields, row_number() OVER in_time AS place,
        lead(updated_at) OVER in_time AS ends
    FROM stamped_records
    WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)
), stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY id, nombre_atributo, valor_atributo ORDER BY place) AS stretch
    FROM numbered JOIN attribute_values USING (organization_fields)
)
SELECT id, nombre_atributo, min(updated_at) AS valid_from, last(ends ORDER BY place) AS valid_to, valor_atributo
FROM stretches
GROUP BY id, nombre_atributo, valor_atributo, stretch
