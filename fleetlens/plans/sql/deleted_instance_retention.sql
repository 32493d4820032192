-- uses: retention_profiles
SELECT * EXCLUDE (time_name) FROM retention_profiles WHERE time_name = 'date_deleted'
