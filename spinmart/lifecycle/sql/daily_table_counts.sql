-- The rows and users per day of the six tables that an erasure must reach.
-- uses: timed_events, dim_user, dim_time, fact_rows
WITH periods AS (
    SELECT userid, start_time
    FROM (SELECT userid, ts, start_time, min(level) AS level FROM timed_events
          WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL)
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
), dated (table_name, moment, person) AS (
    SELECT 'staging_events', start_time, userid FROM timed_events
    UNION ALL SELECT 'dim_user', NULL, user_id FROM dim_user
    UNION ALL SELECT 'dim_time', start_time, NULL FROM dim_time
    UNION ALL SELECT 'fact_songplay', start_time, user_id FROM fact_rows
    UNION ALL SELECT 'level_history', start_time, userid FROM periods
    UNION ALL SELECT 'daily_plays', start_time, userid
              FROM (SELECT DISTINCT * FROM timed_events WHERE page = 'NextSong' AND ts IS NOT NULL)
)
SELECT table_name, moment::DATE AS day, count(*) AS row_count, count(DISTINCT person) AS users
FROM dated
GROUP BY ALL
