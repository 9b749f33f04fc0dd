-- Each user as of their latest event, with the time of that event.
SELECT DISTINCT ON (userid)
       userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
       ts AS as_of_ts
FROM staging_events
WHERE userid IS NOT NULL
ORDER BY userid, ts DESC NULLS FIRST, level, firstname, lastname, gender
