SELECT batch_date, count(*) AS event_count, count(*) - count(ts) AS null_times,
       count(*) FILTER (page = 'NextSong' AND (ts IS NULL OR userid IS NULL OR useragent IS NULL))
           AS bad_plays,
       null_times = 0 AND bad_plays = 0 AS published,
       if(published, sum(if(page = 'NextSong', coalesce(matches, 1), 0)), 0)::BIGINT AS fact_rows
FROM new_events
LEFT JOIN (SELECT title, count(*) AS matches FROM staging_songs GROUP BY title) ON song = title
GROUP BY batch_date
