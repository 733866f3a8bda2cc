-- uses: listed_memberships
SELECT later.snapshot_date, if(earlier.id IS NULL, 'insert', 'update') AS op,
    later.* EXCLUDE (snapshot_date, previous_date, next_date)
FROM listed_memberships AS later
LEFT JOIN listed_memberships AS earlier ON earlier.id = later.id AND earlier.snapshot_date = later.previous_date
WHERE NOT coalesce(earlier.updated_at = later.updated_at, false)
UNION ALL
SELECT next_date, 'delete', * EXCLUDE (snapshot_date, previous_date, next_date)
FROM listed_memberships AS earlier
WHERE next_date IS NOT NULL AND NOT EXISTS (
    SELECT * FROM listed_memberships AS later WHERE later.id = earlier.id AND later.snapshot_date = earlier.next_date)
