-- uses: timed_events
SELECT ts, start_time FROM timed_events
