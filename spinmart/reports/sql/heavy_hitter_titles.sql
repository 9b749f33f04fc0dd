SELECT song, count(*) AS estimated_plays, (sum(count(*)) OVER ())::BIGINT AS total_plays
FROM staging_events
WHERE page = 'NextSong' AND song IS NOT NULL
GROUP BY song
QUALIFY 500 * estimated_plays >= total_plays
