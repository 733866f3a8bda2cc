-- The stream ends in the same table as the daily job.
-- uses: sync_memberships
SELECT * FROM sync_memberships
