WITH members AS (
    SELECT userid, song, count(*) OVER (PARTITION BY userid) AS titles
    FROM staging_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND song IS NOT NULL
    GROUP BY userid, song
    QUALIFY titles >= 10
)
SELECT a.userid AS user_a, b.userid AS user_b, count(*) AS shared_titles,
       shared_titles / (a.titles + b.titles - shared_titles) AS similarity
FROM members AS a
JOIN members AS b ON a.song = b.song AND a.userid < b.userid
GROUP BY a.userid, b.userid, a.titles, b.titles
HAVING similarity >= 0.5
