-- uses: first_arrivals
SELECT start_time::DATE AS play_date,
       count(*) FILTER (first_batch IS NULL) AS plays_before,
       count(DISTINCT userid) FILTER (first_batch IS NULL) AS listeners_before,
       count(*) AS plays, count(DISTINCT userid) AS listeners,
       CASE WHEN plays_before = 0 THEN 'inserted'
            WHEN plays > plays_before THEN 'restated'
            ELSE 'kept'
       END AS outcome
FROM first_arrivals
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY play_date
