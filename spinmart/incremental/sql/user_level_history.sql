-- uses: all_events
WITH sightings AS (
    SELECT userid, ts, min(level) AS level
    FROM all_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, ts
), starts AS (
    SELECT *
    FROM sightings
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid AS user_id, (row_number() OVER timeline)::INT AS version, level, ts AS valid_from_ms,
       lead(ts) OVER timeline AS valid_to_ms, valid_to_ms IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY userid ORDER BY ts)
