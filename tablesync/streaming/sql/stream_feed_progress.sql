-- uses: page_facts
SELECT feed, run_date, count(*) AS pages,
    count(*) FILTER (NOT answered) AS failed_pages,
    coalesce(sum(json_array_length(page_facts.records)) FILTER (answered), 0)::BIGINT AS records,
    count(*) FILTER (is_start) AS slices_started,
    count(*) FILTER (is_last) AS slices_done,
    max(fetched_at) AS last_fetched_at
FROM page_facts
GROUP BY feed, run_date
