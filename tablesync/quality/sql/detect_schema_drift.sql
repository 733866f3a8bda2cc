-- uses: record_fields
WITH runs AS (
    SELECT feed, run_date, count(*) AS records,
        CASE feed WHEN 'organizations' THEN [
            'id', 'name', 'domain_names', 'created_at', 'updated_at', 'details', 'notes', 'group_id', 'shared_tickets',
            'shared_comments', 'tags', 'external_id', 'url', 'organization_fields']
        ELSE [
            'id', 'user_id', 'organization_id', 'default', 'created_at', 'updated_at', 'organization_name',
            'view_tickets', 'url'] END AS expected
    FROM page_records
    WHERE json_type(record) = 'OBJECT'
    GROUP BY feed, run_date
), fields AS (
    SELECT feed, run_date, field, kind FROM record_fields WHERE field IS NOT NULL
    UNION ALL
    SELECT feed, run_date, unnest(expected), NULL FROM runs
)
SELECT feed, run_date, field, records, count(kind) AS present, count(*) FILTER (kind != 'NULL') AS non_null,
    CASE WHEN NOT list_contains(expected, field) THEN 'unknown' WHEN present = 0 THEN 'missing' ELSE 'ok' END AS status
FROM fields JOIN runs USING (feed, run_date)
GROUP BY feed, run_date, field, records, expected
