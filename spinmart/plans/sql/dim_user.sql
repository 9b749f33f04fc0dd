-- uses: latest_users
SELECT * EXCLUDE (as_of_ts) FROM latest_users
