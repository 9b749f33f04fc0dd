WITH sightings AS (
    SELECT userid, ts, min(level) AS level
    FROM staging_events
    WHERE userid IS NOT NULL AND ts > 86400000 AND level IS NOT NULL
    GROUP BY userid, ts
), starts AS (
    SELECT *, lag(level) OVER (PARTITION BY userid ORDER BY ts) AS from_level
    FROM sightings
    QUALIFY level IS DISTINCT FROM from_level
)
SELECT make_timestamp(ts // 1000 * 1000000)::DATE AS change_date, from_level, level AS to_level,
       count(*) AS changes, count(DISTINCT userid) AS users,
       avg(lasted / 86400000) AS mean_days_before
FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS lasted FROM starts)
WHERE from_level IS NOT NULL
GROUP BY ALL
