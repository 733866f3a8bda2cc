-- uses: membership_delta
SELECT * FROM membership_delta
UNION ALL
SELECT * FROM org_memberships SEMI JOIN newest_listing USING (id, updated_at)
UNION ALL
SELECT * FROM org_memberships WHERE NOT EXISTS (SELECT * FROM newest_listing)
