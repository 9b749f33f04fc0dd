-- The true figures behind the listener estimates.
-- uses: timed_events
SELECT artist, date_trunc('week', start_time)::DATE AS week_start, count(*) AS plays,
       count(DISTINCT userid) AS listeners
FROM timed_events
WHERE page = 'NextSong' AND artist IS NOT NULL AND userid IS NOT NULL AND ts IS NOT NULL
GROUP BY artist, ROLLUP (week_start)
