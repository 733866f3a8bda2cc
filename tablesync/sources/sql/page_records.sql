-- Each element of the record array of each answered page, as JSON.
-- uses: page_facts
SELECT feed, run_date, page_no, (generate_subscripts(elements, 1) - 1)::INT AS record_pos, unnest(elements) AS record
FROM (SELECT *, json_extract(records, '$[*]') AS elements FROM page_facts WHERE answered)
