-- uses: timed_new_events, all_songs, dim_time, dim_user
WITH facts AS (
    SELECT start_time::VARCHAR AS start_time, userid::VARCHAR AS user_id, song_id, artist_id
    FROM timed_new_events
    LEFT JOIN all_songs ON song = title
    WHERE page = 'NextSong' AND ts IS NOT NULL AND userid IS NOT NULL AND useragent IS NOT NULL
), used AS (
    UNPIVOT facts ON start_time, user_id, song_id, artist_id INTO NAME column_name VALUE value
), known AS (
    SELECT 'start_time' AS known_in, start_time::VARCHAR AS known_value FROM dim_time
    UNION SELECT 'user_id', user_id::VARCHAR FROM dim_user
    UNION SELECT 'song_id', song_id FROM staging_songs
    UNION SELECT 'artist_id', artist_id FROM staging_songs
)
SELECT column_name, count(value) AS checked_rows,
       count(value) FILTER (known_value IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (known_value IS NULL) AS orphan_keys
FROM (SELECT unnest(['start_time', 'user_id', 'song_id', 'artist_id']) AS column_name)
LEFT JOIN used USING (column_name)
LEFT JOIN known ON known_in = column_name AND known_value = value
GROUP BY column_name
