-- uses: newest_listing
SELECT * FROM newest_listing
UNION ALL
SELECT * FROM org_memberships WHERE NOT EXISTS (SELECT * FROM newest_listing)
