-- A gap ends where a run's cover starts if every cover that starts earlier has ended before.
-- uses: check_feed_completeness
WITH fetches AS (
    SELECT run_date, fetched_at FROM org_changes
    UNION ALL
    SELECT run_date, fetched_at
    FROM org_pages
    WHERE run_date IN (SELECT run_date FROM check_feed_completeness WHERE feed = 'organizations' AND complete)
), covers AS (
    SELECT to_timestamp(epoch(run_date - 1)) AS starts, max(fetched_at) AS ends
    FROM fetches
    GROUP BY run_date
    HAVING starts <= ends
)
SELECT max(earlier.ends) AS gap_start, later.starts AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM covers AS later JOIN covers AS earlier ON earlier.starts < later.starts
GROUP BY later.starts
HAVING gap_start < gap_end
