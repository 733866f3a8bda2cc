-- uses: stamped_records
WITH cells AS (
    SELECT id, updated_at,
        unnest([
            'name', 'domain_names', 'details', 'notes', 'group_id', 'shared_tickets', 'shared_comments', 'tags',
            'external_id']) AS column_name,
        unnest([
            name, coalesce(array_to_string(domain_names, ','), ''), details, notes, group_id::VARCHAR,
            shared_tickets::VARCHAR, shared_comments::VARCHAR, coalesce(array_to_string(tags, ','), ''), external_id
        ]) AS text
    FROM stamped_records
)
SELECT id, updated_at, column_name, lag(text) OVER in_time AS old_value, text AS new_value
FROM cells
WINDOW in_time AS (PARTITION BY id, column_name ORDER BY updated_at)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
