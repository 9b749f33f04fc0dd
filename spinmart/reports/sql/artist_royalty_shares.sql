-- uses: timed_events
WITH weighed AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, artist,
           1 / count(*) OVER (PARTITION BY month_start) AS by_play,
           1 / count(*) OVER (PARTITION BY month_start, userid)
             / count(DISTINCT userid) OVER (PARTITION BY month_start) AS by_user
    FROM (SELECT DISTINCT * FROM timed_events)
    WHERE page = 'NextSong' AND level = 'paid'
      AND userid IS NOT NULL AND artist IS NOT NULL AND ts > 86400000
)
SELECT month_start, artist, count(*) AS paid_plays, fsum(by_play) AS pro_rata_share,
       fsum(by_user) AS user_centric_share
FROM weighed
GROUP BY month_start, artist
