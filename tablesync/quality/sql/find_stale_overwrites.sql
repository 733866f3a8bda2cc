WITH merged AS (
    SELECT run_date, id, record_no, updated_at
    FROM org_changes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY updated_at DESC NULLS LAST, record_no DESC) = 1
), known AS (
    SELECT *, greatest(
        (SELECT max(updated_at) FROM organizations WHERE id = merged.id),
        (SELECT max(updated_at) FROM org_changes WHERE id = merged.id AND run_date < merged.run_date)
    ) AS known_updated_at
    FROM merged
)
SELECT * FROM known WHERE known_updated_at > coalesce(updated_at, '-infinity')
