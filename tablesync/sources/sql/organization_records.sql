-- The typed records of the change feed.
-- uses: record_fields
SELECT run_date, page_no, record_pos,
    max(as_lenient_integer) FILTER (field = 'id') AS id,
    max(as_text) FILTER (field = 'name') AS name,
    coalesce(max(as_text_list) FILTER (field = 'domain_names'), []) AS domain_names,
    max(as_instant) FILTER (field = 'created_at') AS created_at,
    max(as_instant) FILTER (field = 'updated_at') AS updated_at,
    max(as_text) FILTER (field = 'details') AS details,
    max(as_text) FILTER (field = 'notes') AS notes,
    max(as_lenient_integer) FILTER (field = 'group_id') AS group_id,
    max(as_boolean) FILTER (field = 'shared_tickets') AS shared_tickets,
    max(as_boolean) FILTER (field = 'shared_comments') AS shared_comments,
    coalesce(max(as_text_list) FILTER (field = 'tags'), []) AS tags,
    max(as_text) FILTER (field = 'external_id') AS external_id,
    max(as_text) FILTER (field = 'url') AS url,
    max(value::VARCHAR) FILTER (field = 'organization_fields') AS organization_fields,
    count(*) FILTER (field IN ('created_at', 'updated_at') AND kind != 'NULL' AND as_instant IS NULL) > 0
        AS bad_timestamp
FROM record_fields
WHERE feed = 'organizations'
GROUP BY run_date, page_no, record_pos
