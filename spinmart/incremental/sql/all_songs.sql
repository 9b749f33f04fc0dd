-- Staged songs, with a null batch_date, and those of the daily batches.
SELECT * FROM staging_songs UNION ALL BY NAME SELECT * FROM new_songs
