-- The last record of each id in the newest listing.
SELECT * EXCLUDE (record_no, snapshot_date)
FROM membership_snapshots
WHERE id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM membership_snapshots)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
