-- Each distinct event with the first batch that brought it, which is null if it was staged.
-- uses: all_events
SELECT *, make_timestamp(ts // 1000 * 1000000) AS start_time
FROM (
    SELECT * EXCLUDE (batch_date), first(batch_date ORDER BY batch_date NULLS FIRST) AS first_batch
    FROM all_events
    GROUP BY ALL
)
