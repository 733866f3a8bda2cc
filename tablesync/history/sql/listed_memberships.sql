-- The last record of each id in each listing.
-- uses: listing_days
SELECT * EXCLUDE (record_no)
FROM membership_snapshots JOIN listing_days USING (snapshot_date)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY record_no DESC) = 1
