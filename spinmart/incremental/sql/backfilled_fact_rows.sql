-- The fact rows, without ids, that replace unmatched plays once the new songs are known.
-- uses: complete_plays
SELECT start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
       useragent AS user_agent, resolved_on
FROM complete_plays
JOIN (SELECT title, song_id, artist_id, min(batch_date) AS resolved_on FROM new_songs GROUP BY ALL)
    ON song = title
WHERE song NOT IN (SELECT title FROM staging_songs)
