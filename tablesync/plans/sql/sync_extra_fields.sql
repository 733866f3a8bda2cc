-- uses: attribute_values, check_feed_completeness
WITH firsts AS (
    SELECT run_date, id, organization_fields
    FROM organization_records
    WHERE run_date IN (SELECT run_date FROM check_feed_completeness WHERE feed = 'organizations' AND complete)
        AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY page_no, record_pos) = 1
), delivered AS (
    SELECT id, nombre_atributo, valor_atributo
    FROM firsts JOIN attribute_values USING (organization_fields)
    QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
)
SELECT * FROM delivered
UNION ALL
SELECT * FROM org_extra_fields ANTI JOIN delivered USING (id)
