SELECT userid AS user_id, sessionid AS session_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS event_count, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
       list(page ORDER BY ts, iteminsession, page)[1] AS entry_page,
       list(page ORDER BY ts, iteminsession, page)[-1] AS exit_page
FROM (SELECT DISTINCT * FROM staging_events)
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid, sessionid
