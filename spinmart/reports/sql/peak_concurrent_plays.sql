WITH running AS (
    SELECT make_timestamp(second * 1000000) AS moment, count(*) AS playing
    FROM (
        SELECT unnest(range(ts // 1000, ts // 1000 + ceil(length)::BIGINT)) AS second
        FROM (SELECT DISTINCT * FROM staging_events)
        WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0 AND length <= 86400
    )
    GROUP BY second
)
SELECT date_trunc('hour', moment) AS hour_start, max(playing) AS peak_plays,
       first(moment ORDER BY playing DESC, moment) AS peak_at, sum(playing)::BIGINT AS play_seconds
FROM running
GROUP BY hour_start
