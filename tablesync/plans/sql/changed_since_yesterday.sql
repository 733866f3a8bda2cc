SELECT record_no, run_date, id, name, updated_at,
    (SELECT epoch(max(run_date) - 1)::BIGINT FROM org_changes) AS start_time
FROM org_changes
WHERE epoch_us(updated_at) >= (SELECT epoch_us(max(run_date) - 1) FROM org_changes)
