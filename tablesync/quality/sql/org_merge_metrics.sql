WITH arrivals AS (
    SELECT id, min(run_date) AS first_run
    FROM org_changes ANTI JOIN organizations USING (id)
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT run_date, count(*) AS records, count(*) - count(id) AS null_ids, count(id) - count(DISTINCT id) AS repeats,
    count(DISTINCT id) FILTER (first_run = run_date) AS inserted,
    count(DISTINCT id) - inserted AS updated,
    (SELECT count(*) FROM organizations) + (SELECT count(*) FROM arrivals WHERE first_run <= run_date) AS table_rows
FROM org_changes LEFT JOIN arrivals USING (id)
GROUP BY run_date
