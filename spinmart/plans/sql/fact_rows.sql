-- The fact table without its ids.
-- uses: plays_with_songs
SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
       useragent AS user_agent
FROM plays_with_songs
