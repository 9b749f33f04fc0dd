-- The staged songs after a refresh: a new row is added once, and only if it was not there.
SELECT * FROM staging_songs
UNION ALL
(SELECT * EXCLUDE (batch_date) FROM new_songs EXCEPT SELECT * FROM staging_songs)
