-- uses: unerased_events as staging_events, daily_table_counts
SELECT * FROM daily_table_counts
