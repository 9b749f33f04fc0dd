-- uses: matched_plays
SELECT date_trunc('month', start_time)::DATE AS month_start,
       if(year > 0, year // 10 * 10, 0) AS decade,
       count(*) AS plays, count(DISTINCT song_id) AS songs, count(DISTINCT userid) AS listeners,
       sum(if(duration > 0 AND duration <= 86400, duration, 0)) / 3600 AS song_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS month_share
FROM matched_plays
GROUP BY month_start, decade
