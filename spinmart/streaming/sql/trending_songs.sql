-- uses: timed_events
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song))::INT AS place,
       song, count(*) AS plays
FROM (
    SELECT song,
           time_bucket(INTERVAL 6 HOUR, start_time) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM timed_events
    WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL
)
GROUP BY window_start, song
QUALIFY place <= 10
