-- uses: dim_user, dim_song, dim_artist, dim_time, fact_rows, complete_plays
SELECT 1 AS step, 'dim_user' AS table_name, count(*) AS row_count,
       count(DISTINCT user_id) AS distinct_keys, 0::BIGINT AS quarantined
FROM dim_user
UNION ALL
SELECT 2, 'dim_song', count(*), count(DISTINCT song_id), 0 FROM dim_song
UNION ALL
SELECT 3, 'dim_artist', count(*), count(DISTINCT artist_id), 0 FROM dim_artist
UNION ALL
SELECT 4, 'dim_time', count(*), count(DISTINCT start_time),
       (SELECT count(*) FROM staging_events WHERE ts IS NULL)
FROM dim_time
UNION ALL
SELECT 5, 'fact_songplay', count(*), count(*),
       (SELECT count(*) FROM staging_events WHERE page = 'NextSong')
           - (SELECT count(*) FROM complete_plays)
FROM fact_rows
