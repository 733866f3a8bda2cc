-- uses: stamped_records
SELECT listed.record_no, snapshot_date, listed.id, organization_id, org.record_no AS org_record_no,
    org.updated_at AS org_updated_at, org.name AS org_name, org.group_id AS org_group_id
FROM membership_snapshots AS listed
ASOF LEFT JOIN stamped_records AS org
    ON organization_id = org.id AND epoch_us(snapshot_date) >= epoch_us(org.updated_at)
