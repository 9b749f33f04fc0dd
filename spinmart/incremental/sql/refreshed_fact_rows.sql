-- The fact table, without its ids, after one refresh with all new batches.
-- uses: plays_with_songs, backfilled_fact_rows, refreshed_new_plays
SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
       useragent AS user_agent
FROM plays_with_songs
WHERE song_id IS NOT NULL OR song IS NULL OR song NOT IN (SELECT title FROM new_songs)
UNION ALL
SELECT * EXCLUDE (resolved_on) FROM backfilled_fact_rows
UNION ALL
SELECT * FROM refreshed_new_plays
