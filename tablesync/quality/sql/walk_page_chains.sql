-- A breadth-first walk from every start page. No shortest path has more links than its run has pages.
-- uses: page_facts
WITH RECURSIVE pages AS (
    SELECT feed, run_date, page_no, is_start, request_url, if(good AND NOT is_last, next_page, NULL) AS link,
        count(*) OVER (PARTITION BY feed, run_date) AS run_pages
    FROM page_facts
), walks AS (
    SELECT feed, run_date, page_no, link, page_no AS start_page_no, 0 AS hops FROM pages WHERE is_start
    UNION
    SELECT pages.feed, pages.run_date, pages.page_no, pages.link, start_page_no, hops + 1
    FROM walks JOIN pages ON pages.feed = walks.feed AND pages.run_date = walks.run_date AND request_url = walks.link
    WHERE hops < run_pages
)
SELECT feed, page_no, run_date, start_page_no, hops
FROM pages LEFT JOIN walks USING (feed, run_date, page_no)
QUALIFY row_number() OVER (PARTITION BY feed, page_no ORDER BY hops, start_page_no) = 1
