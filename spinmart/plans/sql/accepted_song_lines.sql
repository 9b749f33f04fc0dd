-- The typed song of every accepted song line, with the line it came from.
-- uses: checked_lines
SELECT line_id,
       v['artist_id'] AS artist_id, TRY_CAST(v['artist_latitude'] AS DOUBLE) AS artist_latitude,
       v['artist_location'] AS artist_location,
       TRY_CAST(v['artist_longitude'] AS DOUBLE) AS artist_longitude,
       v['artist_name'] AS artist_name, TRY_CAST(v['duration'] AS DOUBLE) AS duration,
       TRY_CAST(v['num_songs'] AS INT) AS num_songs, v['song_id'] AS song_id, v['title'] AS title,
       TRY_CAST(v['year'] AS INT) AS year
FROM checked_lines
WHERE source = 'songs' AND reason IS NULL
