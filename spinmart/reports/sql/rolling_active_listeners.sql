-- uses: timed_events
WITH visits AS (
    SELECT DISTINCT userid, start_time::DATE AS visit,
           min(start_time::DATE) OVER (PARTITION BY userid) AS first_visit
    FROM timed_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
)
SELECT play_date, count(DISTINCT userid) FILTER (first_visit = play_date) AS new_listeners,
       count(DISTINCT userid) FILTER (visit = play_date) AS listeners_1d,
       count(DISTINCT userid) FILTER (visit > play_date - 7) AS listeners_7d,
       count(DISTINCT userid) AS listeners_28d
FROM (SELECT DISTINCT visit AS play_date FROM visits)
JOIN visits ON visit BETWEEN play_date - 27 AND play_date
GROUP BY play_date
