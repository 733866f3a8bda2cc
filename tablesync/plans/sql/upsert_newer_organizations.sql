-- uses: dedupe_latest_org_record
WITH source AS (
    SELECT * EXCLUDE (organization_fields, record_no, run_date) FROM dedupe_latest_org_record
)
SELECT unnest(CASE
    WHEN source.id IS NULL THEN stored
    WHEN stored.id IS NULL THEN source
    WHEN source.updated_at IS NOT NULL AND stored.updated_at IS NULL THEN source
    WHEN source.updated_at > stored.updated_at THEN source
    ELSE stored END)
FROM organizations AS stored FULL JOIN source ON stored.id = source.id
