-- Each landed page once, with what its body says about paging.
WITH pages AS (
    SELECT DISTINCT 'organizations' AS feed, 'organizations' AS records_key, * FROM org_pages
    UNION ALL
    SELECT DISTINCT 'memberships', 'organization_memberships', * FROM membership_pages
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
    FROM pages
)
SELECT *,
    document IS NOT NULL AS readable,
    readable AND coalesce(http_status = 200, false) AS answered,
    CASE WHEN json_type(document, 'next_page') = 'VARCHAR' THEN document ->> 'next_page' END AS next_page,
    CASE WHEN json_type(document, 'end_of_stream') = 'BOOLEAN' THEN (document ->> 'end_of_stream') = 'true' END
        AS end_of_stream,
    answered AND CASE feed
        WHEN 'organizations' THEN coalesce(end_of_stream OR (NOT end_of_stream AND next_page IS NOT NULL), false)
        ELSE true END AS good,
    answered AND CASE feed
        WHEN 'organizations' THEN coalesce(end_of_stream, false)
        ELSE coalesce(json_type(document, 'next_page'), 'NULL') = 'NULL' END AS is_last,
    json_extract(document, '$.' || records_key) AS records
FROM parsed
