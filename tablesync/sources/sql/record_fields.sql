-- Each field of each record under every typing rule. A record without fields has one row with a null field.
-- uses: page_records
WITH fields AS (
    SELECT feed, run_date, page_no, record_pos,
        unnest(CASE WHEN len(json_keys(record)) > 0 THEN json_keys(record) ELSE [NULL] END) AS field,
        unnest(json_extract(record, '$.*')) AS value
    FROM page_records
)
SELECT *,
    coalesce(json_type(value), 'NULL') AS kind,
    value ->> '$' AS text,
    CASE WHEN kind = 'VARCHAR' THEN text END AS as_text,
    CASE WHEN kind = 'BOOLEAN' THEN text = 'true' END AS as_boolean,
    CASE WHEN kind = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(value, '$[*]'))
        THEN value ->> '$[*]' END AS as_text_list,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT') OR (kind = 'VARCHAR' AND regexp_full_match(text, '[0-9]+'))
        THEN try_cast(text AS BIGINT) END AS as_integer,
    CASE kind
        WHEN 'BOOLEAN' THEN as_boolean::BIGINT
        WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(text AS DOUBLE)) AS BIGINT)
        WHEN 'VARCHAR' THEN try_cast(regexp_extract(text, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
        ELSE as_integer END AS as_lenient_integer,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(text AS TIMESTAMPTZ) END AS as_instant
FROM fields
