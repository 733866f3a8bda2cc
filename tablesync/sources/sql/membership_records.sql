-- The typed records of the listing, from runs in which each of the nine fields occurs.
-- uses: record_fields
SELECT run_date, page_no, record_pos,
    max(as_integer) FILTER (field = 'id') AS id,
    max(as_integer) FILTER (field = 'user_id') AS user_id,
    max(as_integer) FILTER (field = 'organization_id') AS organization_id,
    max(as_boolean) FILTER (field = 'default') AS is_default,
    max(as_instant) FILTER (field = 'created_at') AS created_at,
    max(as_instant) FILTER (field = 'updated_at') AS updated_at,
    max(as_text) FILTER (field = 'organization_name') AS organization_name,
    max(as_boolean) FILTER (field = 'view_tickets') AS view_tickets,
    max(as_text) FILTER (field = 'url') AS url,
    count(*) FILTER (field IN ('created_at', 'updated_at') AND kind != 'NULL' AND as_instant IS NULL) > 0
        AS bad_timestamp
FROM record_fields
WHERE feed = 'memberships' AND run_date IN (
    SELECT run_date
    FROM record_fields
    WHERE feed = 'memberships' AND field IN (
        'id', 'user_id', 'organization_id', 'default', 'created_at', 'updated_at', 'organization_name',
        'view_tickets', 'url')
    GROUP BY run_date
    HAVING count(DISTINCT field) = 9)
GROUP BY run_date, page_no, record_pos
