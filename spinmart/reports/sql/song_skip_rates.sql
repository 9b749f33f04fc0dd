-- uses: play_sequence
SELECT song, count(*) AS judged_plays,
       count(*) FILTER (next_ts - ts < 500 * seconds) AS skipped_plays,
       skipped_plays / judged_plays AS skip_rate
FROM play_sequence
WHERE next_ts IS NOT NULL AND seconds IS NOT NULL
GROUP BY song
