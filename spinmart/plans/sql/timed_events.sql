-- Staged events with their time, cut toward zero to whole seconds.
SELECT *, make_timestamp(ts // 1000 * 1000000) AS start_time
FROM staging_events
