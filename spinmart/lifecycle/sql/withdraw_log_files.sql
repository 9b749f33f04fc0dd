-- uses: user_figures as a, sound_user_figures as b
SELECT user_id, b.first_name, b.last_name, b.gender, b.level,
       CASE WHEN b.events IS NULL THEN 'removed'
            WHEN [a.first_name, a.last_name, a.gender, a.level] IS DISTINCT FROM
                 [b.first_name, b.last_name, b.gender, b.level] THEN 'reverted'
            ELSE 'kept'
       END AS outcome,
       a.events AS events_before, coalesce(b.events, 0) AS events_after,
       a.facts AS fact_rows_before, coalesce(b.facts, 0) AS fact_rows_after
FROM a
LEFT JOIN b USING (user_id)
