-- uses: page_facts
SELECT feed, page_no, run_date, http_status, length(body) AS body_chars, readable,
    CASE WHEN readable THEN coalesce(json_array_length(records), 0)::INT END AS record_count,
    next_page, end_of_stream
FROM page_facts
