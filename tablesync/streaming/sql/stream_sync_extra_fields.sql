-- The stream ends in the same table as the daily loads.
-- uses: load_extra_fields
SELECT * FROM load_extra_fields
