-- uses: refreshed_songs as staging_songs, appended_fact_rows
SELECT * EXCLUDE (batch_date) FROM appended_fact_rows
