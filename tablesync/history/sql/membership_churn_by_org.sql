-- uses: listed_memberships
WITH users AS (
    SELECT DISTINCT snapshot_date, previous_date, next_date, organization_id, user_id
    FROM listed_memberships
    WHERE organization_id IS NOT NULL AND user_id IS NOT NULL
), earlier AS (
    SELECT next_date AS snapshot_date, organization_id, user_id, 1 AS was_in FROM users WHERE next_date IS NOT NULL
), later AS (
    SELECT snapshot_date, organization_id, user_id, 1 AS is_in FROM users WHERE previous_date IS NOT NULL
)
SELECT snapshot_date, organization_id, count(was_in) AS users_before, count(is_in) AS users_now,
    count(*) - count(was_in) AS joined, count(*) - count(is_in) AS departed
FROM earlier FULL JOIN later USING (snapshot_date, organization_id, user_id)
GROUP BY snapshot_date, organization_id
