-- uses: all_events, all_songs
WITH events AS (
    SELECT *, batch_date IS NULL AS first_load FROM all_events
), songs AS (
    SELECT *, batch_date IS NULL AS first_load FROM all_songs
), keys AS (
    SELECT 'user_id' AS key_column, userid::VARCHAR AS value FROM events GROUP BY first_load, userid
    UNION ALL
    SELECT 'song_id', song_id FROM songs
    UNION ALL
    SELECT 'artist_id', artist_id FROM songs GROUP BY first_load, artist_id
    UNION ALL
    SELECT 'start_time', (ts // 1000)::VARCHAR FROM events GROUP BY first_load, ts // 1000
    UNION ALL
    SELECT 'songplay_id', (row_number() OVER ())::VARCHAR
    FROM events
    LEFT JOIN songs ON song = title AND events.first_load = songs.first_load
    WHERE page = 'NextSong' AND ts IS NOT NULL AND userid IS NOT NULL AND useragent IS NOT NULL
), declared (table_name, key_column) AS (
    VALUES ('dim_user', 'user_id'), ('dim_song', 'song_id'), ('dim_artist', 'artist_id'),
           ('dim_time', 'start_time'), ('fact_songplay', 'songplay_id')
)
SELECT table_name, key_column, coalesce(sum(copies), 0)::BIGINT AS row_count,
       count(value) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(max(copies), 0) AS most_copies
FROM declared
LEFT JOIN (SELECT *, count(*) AS copies FROM keys WHERE value IS NOT NULL GROUP BY ALL)
    USING (key_column)
GROUP BY table_name, key_column
