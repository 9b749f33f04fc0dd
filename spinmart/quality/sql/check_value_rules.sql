-- Each rule gives a pair: the rows that it applies to, and those that break it.
WITH events AS (
    SELECT [count(ts), count(*) FILTER (ts <= 86400000)] AS clock_is_set,
           [count(ts = registration), count(*) FILTER (ts < registration)]
               AS event_follows_registration,
           [count(level), count(*) FILTER (level <> 'free' AND level <> 'paid')] AS level_is_known,
           [count(length), count(*) FILTER (length <= 0 OR length > 86400)] AS length_is_plausible,
           [count(song), count(song) FILTER (page IS DISTINCT FROM 'NextSong')]
               AS song_is_on_play_page,
           [count(*) FILTER (page = 'NextSong'),
            count(*) FILTER (page = 'NextSong' AND (song IS NULL OR song = ''))]
               AS play_names_a_song,
           [count(auth), count(auth) FILTER (if(userid IS NULL, auth = 'Logged In',
                                                auth <> 'Logged In'))] AS user_matches_login
    FROM staging_events
), songs AS (
    SELECT [count(duration), count(*) FILTER (duration <= 0 OR duration > 86400)]
               AS duration_is_plausible,
           [count(artist_latitude), count(*) FILTER (artist_latitude NOT BETWEEN -90 AND 90)]
               AS latitude_is_in_range,
           [count(artist_longitude), count(*) FILTER (artist_longitude NOT BETWEEN -180 AND 180)]
               AS longitude_is_in_range,
           [count(*), count(artist_latitude) + count(artist_longitude)
                          - 2 * count(artist_latitude + artist_longitude)] AS position_is_whole,
           [count(*) FILTER (year <> 0),
            count(*) FILTER (year <> 0 AND (year < 1860 OR year > 2100))] AS year_is_plausible
    FROM staging_songs
)
SELECT 'staging_events' AS table_name, rule, pair[1] AS checked_rows, pair[2] AS failing_rows
FROM events UNPIVOT (pair FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'staging_songs', rule, pair[1], pair[2] FROM songs UNPIVOT (pair FOR rule IN (COLUMNS(*)))
