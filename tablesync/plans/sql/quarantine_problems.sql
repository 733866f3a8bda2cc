-- The problems that put a record of the change feed in quarantine.
-- uses: organization_records
SELECT run_date, page_no, record_pos, 'bad_id' AS problem FROM organization_records WHERE id IS NULL
UNION ALL
SELECT run_date, page_no, record_pos, 'bad_' || field
FROM record_fields
WHERE feed = 'organizations' AND kind != 'NULL' AND (
    (field = 'group_id' AND as_lenient_integer IS NULL)
    OR (field IN ('created_at', 'updated_at') AND as_instant IS NULL))
