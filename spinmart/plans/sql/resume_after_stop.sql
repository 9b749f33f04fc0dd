-- uses: accepted_events as staging_events, accepted_songs as staging_songs, core_table_counts
SELECT step, table_name, if(step < 5, row_count, 0) AS rows_at_stop, row_count AS rows_at_end,
       if(step < 5, 1, 2) AS written_by_run
FROM core_table_counts
