-- uses: page_facts
WITH wanted AS (
    (SELECT feed, run_date, request_url FROM page_facts
    UNION
    SELECT feed, run_date, next_page FROM page_facts WHERE good AND NOT is_last AND next_page IS NOT NULL)
    EXCEPT
    SELECT feed, run_date, request_url FROM page_facts WHERE good
)
SELECT feed, run_date, request_url AS url, count(page_no) AS attempts,
    coalesce(arg_max(
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN NOT readable THEN 'bad_body'
            ELSE 'no_end_marker' END, page_no), 'not_landed') AS reason
FROM wanted LEFT JOIN page_facts USING (feed, run_date, request_url)
GROUP BY feed, run_date, request_url
