-- uses: accepted_song_lines
SELECT * EXCLUDE (line_id) FROM accepted_song_lines
