-- The fact rows, without ids, of the plays that the daily batches bring for the first time.
-- uses: first_arrivals
SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
       useragent AS user_agent, first_batch AS batch_date
FROM first_arrivals
LEFT JOIN staging_songs ON song = title
WHERE first_batch IS NOT NULL AND page = 'NextSong'
  AND ts IS NOT NULL AND userid IS NOT NULL AND useragent IS NOT NULL
