-- uses: complete_plays
SELECT *, plays * (song_rows - 1) AS extra_fact_rows
FROM (
    SELECT title, count(*) AS song_rows, count(DISTINCT song_id) AS song_ids,
           count(DISTINCT artist_id) AS artist_ids,
           (SELECT count(*) FROM complete_plays WHERE song = title) AS plays
    FROM staging_songs
    GROUP BY title
)
WHERE song_rows > 1
