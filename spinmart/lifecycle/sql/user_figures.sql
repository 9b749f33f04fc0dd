-- Each user of a load from JSON, with their staged events and fact rows.
-- uses: accepted_events as staging_events, accepted_songs as staging_songs, dim_user, fact_rows
SELECT *, (SELECT count(*) FROM staging_events WHERE userid = dim_user.user_id) AS events,
       (SELECT count(*) FROM fact_rows WHERE fact_rows.user_id = dim_user.user_id) AS facts
FROM dim_user
