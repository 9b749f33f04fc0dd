-- uses: timed_new_events, dim_time
SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
       week(start_time)::INT AS week, month(start_time)::INT AS month,
       year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday,
       min(batch_date) AS first_batch
FROM timed_new_events
ANTI JOIN dim_time USING (start_time)
WHERE ts IS NOT NULL
GROUP BY start_time
