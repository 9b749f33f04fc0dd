-- uses: all_events
WITH arrivals AS (
    SELECT unnest(batches) AS batch_date, staged, make_timestamp(ts // 1000 * 1000000) AS start_time
    FROM (
        SELECT * EXCLUDE (batch_date), list(batch_date) AS batches,
               bool_or(batch_date IS NULL) AS staged
        FROM all_events
        GROUP BY ALL
    )
)
SELECT batch_date, (batch_date - start_time::DATE)::INT AS days_late, count(*) AS event_count,
       count(*) FILTER (staged) AS already_staged,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_date) AS batch_share
FROM arrivals
WHERE batch_date IS NOT NULL
GROUP BY batch_date, days_late
