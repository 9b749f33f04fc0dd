-- uses: timed_events
WITH days AS (
    SELECT start_time::DATE AS day, count(*) AS events FROM timed_events WHERE ts > 86400000
    GROUP BY day
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_date FROM days
), compared AS (
    SELECT event_date, coalesce((SELECT events FROM days WHERE day = event_date), 0) AS event_count,
           (SELECT median(events) FROM days WHERE event_date - day IN (7, 14, 21, 28))
               AS usual_count
    FROM calendar
)
SELECT *,
       CASE WHEN usual_count IS NULL THEN 'no_history'
            WHEN event_count < usual_count / 2 THEN 'drop'
            WHEN event_count > usual_count * 2 THEN 'spike'
            ELSE 'normal'
       END AS verdict
FROM compared
WHERE event_count > 0 OR usual_count IS NOT NULL
