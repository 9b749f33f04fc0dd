-- uses: matched_plays
SELECT (row_number() OVER (ORDER BY plays DESC, song_id))::INT AS place, song_id, title, artist_id,
       plays, listeners, paid_plays
FROM (
    SELECT song_id, count(*) AS plays, count(DISTINCT userid) AS listeners,
           count(*) FILTER (level = 'paid') AS paid_plays
    FROM matched_plays
    GROUP BY song_id
)
JOIN (SELECT DISTINCT ON (song_id) * FROM staging_songs ORDER BY song_id, title, artist_id)
    USING (song_id)
QUALIFY place <= 100
