-- uses: timed_events
WITH played AS (
    SELECT * FROM timed_events WHERE page = 'NextSong'
), favourites AS (
    SELECT DISTINCT ON (userid) userid, artist AS top_artist, count(*) AS artist_plays
    FROM played
    WHERE artist IS NOT NULL
    GROUP BY userid, artist
    ORDER BY userid, artist_plays DESC, artist
)
SELECT userid AS user_id, count(page) AS plays, count(DISTINCT song) AS titles,
       count(DISTINCT start_time::DATE) AS play_days,
       sum(if(length > 0 AND length <= 86400, length, 0)) / 3600 AS song_hours,
       top_artist, coalesce(artist_plays, 0) AS top_artist_plays
FROM (SELECT DISTINCT userid FROM staging_events WHERE userid IS NOT NULL)
LEFT JOIN played USING (userid)
LEFT JOIN favourites USING (userid)
GROUP BY userid, top_artist, artist_plays
