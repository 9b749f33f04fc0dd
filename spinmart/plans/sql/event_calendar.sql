-- uses: event_times, dim_time
SELECT * EXCLUDE (start_time) FROM event_times LEFT JOIN dim_time USING (start_time)
