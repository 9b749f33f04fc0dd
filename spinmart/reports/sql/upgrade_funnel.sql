WITH started AS (
    SELECT userid AS user_id, min(ts) AS free_play_ts
    FROM staging_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND page = 'NextSong' AND level = 'free'
    GROUP BY userid
), offered AS (
    SELECT *, (SELECT min(ts) FROM staging_events
               WHERE userid = user_id AND page = 'Upgrade' AND ts > free_play_ts) AS offer_ts
    FROM started
), confirmed AS (
    SELECT *, (SELECT min(ts) FROM staging_events
               WHERE userid = user_id AND page = 'ConfirmUpgrade' AND ts > offer_ts) AS confirm_ts
    FROM offered
), paying AS (
    SELECT *, (SELECT min(ts) FROM staging_events
               WHERE userid = user_id AND page = 'NextSong' AND level = 'paid' AND ts > confirm_ts)
               AS paid_play_ts
    FROM confirmed
)
SELECT *, list_count([free_play_ts, offer_ts, confirm_ts, paid_play_ts])::INT AS steps_reached
FROM paying
