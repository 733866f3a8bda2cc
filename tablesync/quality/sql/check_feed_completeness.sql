-- uses: page_facts
SELECT feed, run_date, count(*) AS pages,
    count(*) FILTER (NOT good) AS bad_pages,
    count(*) FILTER (is_start) AS start_pages,
    count(*) FILTER (is_last) AS last_pages,
    count(*) FILTER (good AND NOT is_last AND NOT EXISTS (
        SELECT * FROM page_facts AS other
        WHERE other.feed = page.feed AND other.run_date = page.run_date AND other.request_url = page.next_page
    )) AS dangling_links,
    count(*) FILTER (NOT good) = 0 AND start_pages = last_pages AND start_pages >= 1 AND list_has_all(
        list(request_url), coalesce(list(coalesce(next_page, '')) FILTER (good AND NOT is_last), [])) AS complete
FROM page_facts AS page
GROUP BY feed, run_date
