WITH marked AS (
    SELECT run_date, updated_at,
        id IS NOT NULL AND updated_at IS NOT NULL
            AND record_no = min(record_no) OVER (PARTITION BY id, updated_at, run_date) AS is_version,
        run_date > min(run_date) OVER (PARTITION BY id, updated_at) AS was_seen
    FROM org_changes
)
SELECT run_date, count(*) AS records,
    count(*) FILTER (is_version) AS versions,
    count(*) FILTER (is_version AND was_seen) AS seen_before,
    count(*) FILTER (is_version AND NOT was_seen AND epoch_us(updated_at) < epoch_us(run_date - 1)) AS late,
    seen_before / nullif(versions, 0) AS overlap_share
FROM marked
GROUP BY run_date
