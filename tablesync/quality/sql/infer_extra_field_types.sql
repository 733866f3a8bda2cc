WITH members AS (
    SELECT run_date, unnest(json_keys(document)) AS nombre_atributo, unnest(json_type(document, '$.*')) AS kind
    FROM (SELECT run_date, CASE WHEN json_valid(organization_fields) THEN organization_fields END AS document
        FROM org_changes)
)
SELECT nombre_atributo,
    count(*) FILTER (kind = 'NULL') AS "nulls",
    count(*) FILTER (kind = 'BOOLEAN') AS booleans,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT')) AS integers,
    count(*) FILTER (kind = 'DOUBLE') AS decimals,
    count(*) FILTER (kind = 'VARCHAR') AS strings,
    count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS nested,
    CASE count(*) - "nulls" WHEN 0 THEN 'string' WHEN booleans THEN 'boolean' WHEN integers THEN 'bigint'
        WHEN integers + decimals THEN 'double' ELSE 'string' END AS inferred_type,
    min(run_date) AS first_run_date
FROM members
GROUP BY nombre_atributo
