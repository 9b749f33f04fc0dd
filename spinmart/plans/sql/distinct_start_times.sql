-- uses: timed_events
SELECT DISTINCT start_time FROM timed_events
