WITH plays AS (
    SELECT *, row_number() OVER () AS play_no,
           regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g') AS folded,
           regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g') AS played_artist
    FROM staging_events
    WHERE page = 'NextSong'
), catalogue AS (
    SELECT *, regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') AS folded,
           regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g') AS listed_artist
    FROM staging_songs
)
SELECT DISTINCT ON (play_no)
       userid AS user_id, ts, song, song_id, artist_id,
       CASE WHEN song_id IS NULL THEN 'none'
            WHEN played_artist = listed_artist THEN 'title_artist'
            ELSE 'title'
       END AS match_kind
FROM plays
LEFT JOIN catalogue USING (folded)
ORDER BY play_no, match_kind <> 'title_artist',
         CASE WHEN isfinite(duration - length) THEN abs(duration - length) END, song_id, artist_id
