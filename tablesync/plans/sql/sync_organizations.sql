-- uses: organization_records, check_feed_completeness
WITH winners AS (
    SELECT * EXCLUDE (run_date, page_no, record_pos, organization_fields, bad_timestamp)
    FROM organization_records
    WHERE run_date IN (SELECT run_date FROM check_feed_completeness WHERE feed = 'organizations' AND complete)
        AND run_date NOT IN (SELECT run_date FROM organization_records WHERE bad_timestamp)
        AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY run_date DESC, updated_at DESC NULLS LAST, page_no DESC, record_pos DESC) = 1
)
SELECT winners.* FROM winners LEFT JOIN organizations USING (id)
UNION ALL
SELECT * FROM organizations ANTI JOIN winners USING (id)
