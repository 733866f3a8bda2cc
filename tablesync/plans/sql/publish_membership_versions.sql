-- The table is synced to one listing after the other; a listing without a usable id takes no turn.
-- uses: listed_memberships
WITH RECURSIVE turns AS (
    SELECT snapshot_date, count(id) > 0 AS usable, count(*) FILTER (usable) OVER (ORDER BY snapshot_date) AS turn
    FROM membership_snapshots
    GROUP BY snapshot_date
), states AS (
    SELECT 0::BIGINT AS turn, id, updated_at, is_default, 'stored' AS op FROM org_memberships
    UNION ALL
    SELECT turns.turn, listed.id, listed.updated_at,
        if(states.updated_at = listed.updated_at, states.is_default, listed.is_default),
        CASE WHEN states.id IS NULL THEN 'insert' WHEN states.updated_at = listed.updated_at THEN 'unchanged'
            ELSE 'update' END
    FROM listed_memberships AS listed JOIN turns USING (snapshot_date) LEFT JOIN states ON states.id = listed.id
    WHERE turns.turn = (SELECT max(turn) + 1 FROM states)
), counts AS (
    SELECT turn, count(*) AS row_count, count(*) FILTER (is_default) AS default_rows,
        count(*) FILTER (op = 'insert') AS inserts,
        count(*) FILTER (op = 'update') AS updates,
        count(*) FILTER (op = 'unchanged') AS stays,
        lag(row_count) OVER (ORDER BY turn) - updates - stays AS deletes
    FROM states
    GROUP BY turn
)
SELECT snapshot_date,
    if(usable, inserts, 0) AS inserted,
    if(usable, updates, 0) AS updated,
    if(usable, deletes, 0) AS deleted,
    if(usable, stays, 0) AS unchanged,
    inserted + updated + deleted > 0 AS published,
    row_count, default_rows
FROM turns JOIN counts USING (turn)
