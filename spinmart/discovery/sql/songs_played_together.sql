WITH members AS (
    SELECT userid, sessionid, song, count(*) OVER (PARTITION BY song) AS sessions
    FROM staging_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL AND song IS NOT NULL
    GROUP BY userid, sessionid, song
), pairs AS (
    SELECT a.song, b.song AS other_song, count(*) AS together,
           together / (a.sessions + b.sessions - together) AS similarity
    FROM members AS a
    JOIN members AS b USING (userid, sessionid)
    WHERE a.song <> b.song
    GROUP BY a.song, b.song, a.sessions, b.sessions
    HAVING together >= 2
)
SELECT song,
       (row_number() OVER (PARTITION BY song ORDER BY similarity DESC, other_song))::INT AS place,
       other_song, together, similarity
FROM pairs
QUALIFY place <= 10
