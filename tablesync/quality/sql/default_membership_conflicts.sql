SELECT user_id, count(*) AS memberships, count(*) FILTER (is_default) AS "defaults",
    if("defaults" = 0, 'no_default', 'many_defaults') AS problem,
    coalesce(list(id ORDER BY id) FILTER (is_default), []) AS default_ids
FROM org_memberships
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING "defaults" != 1
