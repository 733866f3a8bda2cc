-- uses: stamped_records
WITH starts AS (
    SELECT id, updated_at, struct_pack(
        name, domain_names, details, notes, group_id, shared_tickets, shared_comments, tags, external_id) AS content
    FROM stamped_records
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, (row_number() OVER in_time)::INT AS version_no, updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to, content.*
FROM starts
WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)
