-- uses: organization_records
WITH winners AS (
    SELECT * EXCLUDE (run_date, page_no, record_pos, organization_fields, bad_timestamp)
    FROM organization_records
    WHERE id IS NOT NULL AND NOT bad_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY run_date DESC, updated_at DESC NULLS LAST, page_no DESC, record_pos DESC) = 1
)
SELECT winners.* FROM winners LEFT JOIN organizations USING (id)
UNION ALL
SELECT * FROM organizations ANTI JOIN winners USING (id)
