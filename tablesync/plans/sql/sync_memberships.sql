-- The table is synced to one valid listing after the other.
-- uses: membership_records, check_feed_completeness
WITH RECURSIVE turns AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS turn
    FROM membership_records
    WHERE run_date IN (SELECT run_date FROM check_feed_completeness WHERE feed = 'memberships' AND complete)
    GROUP BY run_date
    HAVING count(id) > 0 AND NOT bool_or(bad_timestamp)
), listed AS (
    SELECT turn, id, struct_pack(
        id, user_id, organization_id, is_default, created_at, updated_at, organization_name, view_tickets, url
    ) AS membership
    FROM membership_records JOIN turns USING (run_date)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY turn, id ORDER BY page_no DESC, record_pos DESC) = 1
), states AS (
    SELECT 0::BIGINT AS turn, id, stored AS membership FROM org_memberships AS stored
    UNION ALL
    SELECT listed.turn, listed.id,
        if(states.membership.updated_at = listed.membership.updated_at, states.membership, listed.membership)
    FROM listed LEFT JOIN states ON states.id = listed.id
    WHERE listed.turn = (SELECT max(turn) + 1 FROM states)
)
SELECT unnest(membership) FROM states WHERE turn = (SELECT count(*) FROM turns)
