-- Every row of the star as its key and the text of the values that two builds must share.
-- uses: dim_user, dim_song, dim_artist, dim_time, fact_rows
SELECT 'dim_user' AS table_name, user_id::VARCHAR AS key_value,
       to_json(dim_user)::VARCHAR AS content
FROM dim_user
UNION ALL
SELECT 'dim_song', song_id, json_array(title, artist_id, year, duration + 0)::VARCHAR FROM dim_song
UNION ALL
SELECT 'dim_artist', artist_id, '' FROM dim_artist
UNION ALL
SELECT 'dim_time', epoch(start_time)::BIGINT::VARCHAR, '' FROM dim_time
UNION ALL
SELECT 'fact_songplay', user_id::VARCHAR, to_json(fact_rows)::VARCHAR FROM fact_rows
