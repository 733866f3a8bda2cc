SELECT to_timestamp(floor(epoch(updated_at) / 3600) * 3600) AS hour_start, count(*) AS deliveries,
    count(DISTINCT (id, updated_at)) AS changes,
    count(DISTINCT id) AS organizations,
    count(*) FILTER (fetched_at > updated_at + INTERVAL 48 HOUR) AS late_deliveries
FROM org_changes
WHERE id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY hour_start
