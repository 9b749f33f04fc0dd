-- The fact rows that have a song, with every column of the play and of the song row.
-- uses: plays_with_songs
SELECT * FROM plays_with_songs WHERE song_id IS NOT NULL
