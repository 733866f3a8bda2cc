-- uses: organization_records
SELECT * EXCLUDE (organization_fields, bad_timestamp) FROM organization_records
