WITH marked AS (
    SELECT userid, ts, level, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000 AS opens
    FROM staging_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
)
SELECT userid AS user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts) AS pauses FROM marked
)
GROUP BY userid, pauses
