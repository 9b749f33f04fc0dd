-- uses: all_events, dim_user
WITH merged AS (
    SELECT DISTINCT ON (userid)
           userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM all_events
    WHERE userid IS NOT NULL
    ORDER BY userid, ts DESC NULLS FIRST, level, firstname, lastname, gender
)
SELECT *,
       CASE WHEN user_id NOT IN (SELECT user_id FROM dim_user) THEN 'inserted'
            WHEN user_id IN (SELECT user_id FROM (FROM merged EXCEPT FROM dim_user)) THEN 'updated'
            ELSE 'kept'
       END AS outcome
FROM merged
