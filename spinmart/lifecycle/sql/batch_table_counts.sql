-- The rows of all seven tables after a load of the new batches alone.
-- uses: batch_events as staging_events, batch_songs as staging_songs, core_table_counts
SELECT * FROM core_table_counts
