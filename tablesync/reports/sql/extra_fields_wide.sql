WITH texts AS (
    SELECT id,
        max(value) FILTER (name = 'plan') AS "plan",
        max(value) FILTER (name = 'region') AS region,
        max(value) FILTER (name = 'seats') AS seats,
        max(value) FILTER (name = 'annual_value') AS annual_value,
        max(value) FILTER (name = 'is_reseller') AS is_reseller,
        max(value) FILTER (name = 'renewal_date') AS renewal_date,
        count(DISTINCT name) FILTER (
            name NOT IN ('plan', 'region', 'seats', 'annual_value', 'is_reseller', 'renewal_date')) AS other_attributes
    FROM (SELECT id, nombre_atributo AS name, nullif(valor_atributo, 'None') AS value FROM org_extra_fields)
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT * REPLACE (
    try_cast(regexp_extract(seats, '^-?[0-9]+$') AS BIGINT) AS seats,
    try_cast(regexp_extract(annual_value, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS annual_value,
    CASE is_reseller WHEN 'True' THEN true WHEN 'False' THEN false END AS is_reseller,
    try_cast(regexp_extract(renewal_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS renewal_date)
FROM texts
