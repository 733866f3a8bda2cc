-- uses: membership_records
SELECT * EXCLUDE (bad_timestamp) FROM membership_records
