-- uses: all_songs
WITH started AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
    FROM staging_songs
    ORDER BY song_id, title, artist_id, year, duration
), merged AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration, batch_date AS last_batch
    FROM all_songs
    ORDER BY song_id, batch_date DESC NULLS LAST, title, artist_id, year, duration
), changed AS (
    SELECT * EXCLUDE (last_batch) FROM merged EXCEPT SELECT * FROM started
)
SELECT *,
       CASE WHEN song_id NOT IN (SELECT song_id FROM started) THEN 'inserted'
            WHEN song_id IN (SELECT song_id FROM changed) THEN 'updated'
            ELSE 'kept'
       END AS outcome
FROM merged
