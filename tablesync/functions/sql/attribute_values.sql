-- The members of every attribute object in Python notation. Of the unprintable characters inside
-- arrays and objects, only line feeds and tabs are escaped here.
-- uses: organization_records
WITH objects AS (
    SELECT organization_fields, CASE WHEN json_valid(organization_fields) THEN organization_fields::JSON END AS document
    FROM (SELECT organization_fields FROM org_changes UNION SELECT organization_fields FROM organization_records)
), members AS (
    SELECT organization_fields, unnest(json_keys(document)) AS name, unnest(json_extract(document, '$.*')) AS value
    FROM objects
)
SELECT organization_fields, name AS nombre_atributo,
    CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' ELSE array_to_string([
        CASE WHEN token LIKE '"%' THEN [
                CASE WHEN contains(text, '''') AND NOT contains(text, '"') THEN '"' || text || '"'
                    ELSE '''' || replace(text, '''', '\''') || '''' END
                FOR text IN [(token ->> '$').replace('\', '\\').replace(chr(10), '\n').replace(chr(9), '\t')]][1]
            WHEN token = 'null' THEN 'None'
            WHEN token = 'true' THEN 'True'
            WHEN token = 'false' THEN 'False'
            WHEN token IN (',', ':') THEN token || ' '
            ELSE token END
        FOR token IN regexp_extract_all(coalesce(value::VARCHAR, 'null'), '"(?:[^"\\]|\\.)*"|[\w.+-]+|.')], '')
    END AS valor_atributo
FROM members
