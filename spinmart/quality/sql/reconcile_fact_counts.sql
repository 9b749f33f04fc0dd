-- uses: timed_events
SELECT start_time::DATE AS play_date, count(*) AS plays, count(*) - count(matches) AS set_aside,
       count(*) FILTER (matches = 0) AS unmatched, count(*) FILTER (matches = 1) AS matched_once,
       count(*) FILTER (matches > 1) AS matched_many,
       unmatched + coalesce(sum(matches), 0)::BIGINT AS fact_rows
FROM (
    SELECT start_time,
           CASE WHEN ts IS NOT NULL AND userid IS NOT NULL AND useragent IS NOT NULL
                THEN (SELECT count(*) FROM staging_songs WHERE title = song)
           END AS matches
    FROM timed_events
    WHERE page = 'NextSong'
)
GROUP BY play_date
