-- uses: listed_memberships
WITH stretches AS (
    SELECT *, (SELECT count(*) FROM listing_days WHERE snapshot_date <= listed.snapshot_date)
        - row_number() OVER (PARTITION BY id ORDER BY snapshot_date) AS listings_missed
    FROM listed_memberships AS listed
)
SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
    last(next_date ORDER BY snapshot_date) AS removed_on,
    count(*)::INT AS snapshots,
    last(user_id ORDER BY snapshot_date) AS user_id,
    last(organization_id ORDER BY snapshot_date) AS organization_id
FROM stretches
GROUP BY id, listings_missed
