-- uses: newest_listing
SELECT * FROM newest_listing ANTI JOIN org_memberships USING (id, updated_at)
