-- uses: dim_user, dim_song, dim_artist, distinct_start_times
SELECT *, null_rows = 0 AS passed
FROM (
    SELECT 'dim_user' AS table_name, 'user_id' AS column_name, count(*) AS row_count,
           count(*) - count(user_id) AS null_rows
    FROM dim_user
    UNION ALL
    SELECT 'dim_song', unnest(['song_id', 'title', 'artist_id']), count(*),
           count(*) - unnest([count(song_id), count(title), count(artist_id)])
    FROM dim_song
    UNION ALL
    SELECT 'dim_artist', unnest(['artist_id', 'name']), count(*),
           count(*) - unnest([count(artist_id), count(name)])
    FROM dim_artist
    UNION ALL
    SELECT 'dim_time', unnest(['start_time', 'hour', 'day', 'week', 'month', 'year', 'weekday']),
           count(*), count(*) - count(start_time)
    FROM distinct_start_times
    UNION ALL
    SELECT 'fact_songplay', unnest(['songplay_id', 'start_time', 'user_id', 'user_agent']),
           count(*),
           count(*) - unnest([count(*), count(ts), count(userid), count(useragent)])
    FROM (FROM staging_events WHERE page = 'NextSong')
    LEFT JOIN staging_songs ON song = title
)
