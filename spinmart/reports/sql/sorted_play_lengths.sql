-- Each day's played lengths in order, among which the estimated quantiles must lie.
-- uses: timed_events
SELECT start_time::DATE AS play_date, list(length ORDER BY length) AS lengths
FROM timed_events
WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0 AND length <= 86400
GROUP BY play_date
