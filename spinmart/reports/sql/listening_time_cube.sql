-- uses: fact_rows, dim_time
SELECT grouping(weekday, hour, level)::INT AS rolled_up, weekday, hour, level, count(*) AS plays,
       count(song_id) AS matched_plays, count(DISTINCT user_id) AS listeners
FROM fact_rows
JOIN dim_time USING (start_time)
GROUP BY CUBE (weekday, hour, level)
HAVING plays > 0
