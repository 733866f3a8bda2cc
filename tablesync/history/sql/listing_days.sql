-- The day of each listing with the days of its neighbours.
SELECT snapshot_date, lag(snapshot_date) OVER in_order AS previous_date, lead(snapshot_date) OVER in_order AS next_date
FROM (SELECT DISTINCT snapshot_date FROM membership_snapshots)
WINDOW in_order AS (ORDER BY snapshot_date)
