WITH seconds AS (
    SELECT userid, sessionid, unnest(range(ts // 1000, ts // 1000 + ceil(length)::BIGINT)) AS moment
    FROM staging_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL
      AND ts > 86400000 AND length > 0 AND length <= 86400
)
SELECT userid AS user_id, count(*) AS listening_seconds,
       count(*) FILTER (sessions > 1) AS shared_seconds, max(sessions) AS most_sessions
FROM (SELECT userid, count(DISTINCT sessionid) AS sessions FROM seconds GROUP BY userid, moment)
GROUP BY userid
HAVING most_sessions > 1
