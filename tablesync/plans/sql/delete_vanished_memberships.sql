-- uses: newest_listing
SELECT * FROM org_memberships ANTI JOIN newest_listing USING (id) WHERE EXISTS (SELECT * FROM newest_listing)
