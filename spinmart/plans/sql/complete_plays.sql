-- The plays that the fact table can hold.
-- uses: timed_events
SELECT *
FROM timed_events
WHERE page = 'NextSong' AND ts IS NOT NULL AND userid IS NOT NULL AND useragent IS NOT NULL
