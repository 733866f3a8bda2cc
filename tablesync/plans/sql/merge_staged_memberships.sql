SELECT * EXCLUDE (record_no)
FROM membership_staging
WHERE record_no IN (SELECT max(record_no) FROM membership_staging WHERE id IS NOT NULL GROUP BY id)
UNION ALL
SELECT * FROM org_memberships ANTI JOIN membership_staging USING (id)
