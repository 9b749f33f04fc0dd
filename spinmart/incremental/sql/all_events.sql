-- Staged events, with a null batch_date, and those of the daily batches.
SELECT * FROM staging_events UNION ALL BY NAME SELECT * FROM new_events
