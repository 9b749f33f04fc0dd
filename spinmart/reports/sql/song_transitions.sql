-- uses: play_sequence
SELECT song AS from_song, next_song AS to_song, count(*) AS transitions,
       count(DISTINCT userid) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY song) AS probability
FROM play_sequence
WHERE next_song IS NOT NULL
GROUP BY song, next_song
