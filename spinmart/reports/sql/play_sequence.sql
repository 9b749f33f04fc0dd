-- Each distinct play of a session, with its plausible length and the play that follows it.
SELECT userid, ts, song, max(length) FILTER (length > 0 AND length <= 86400) AS seconds,
       lead(ts) OVER session AS next_ts, lead(song) OVER session AS next_song
FROM staging_events
WHERE page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
  AND song IS NOT NULL
GROUP BY userid, sessionid, ts, song
WINDOW session AS (PARTITION BY userid, sessionid ORDER BY ts, song)
