-- The fact rows of a load from JSON, without ids, joined to the user and time dimensions.
-- uses: accepted_events as staging_events, accepted_songs as staging_songs
-- uses: fact_rows, dim_user, dim_time
SELECT fact_rows.*, dim_user.level AS current_level, week, weekday
FROM fact_rows
JOIN dim_user USING (user_id)
JOIN dim_time USING (start_time)
