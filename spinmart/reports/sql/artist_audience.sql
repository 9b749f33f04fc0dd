-- uses: matched_plays
SELECT artist_id, songs, count(song_id) AS plays, count(DISTINCT song_id) AS songs_played,
       count(DISTINCT userid) AS listeners,
       count(DISTINCT userid) FILTER (days > 1) AS returning_listeners,
       count(*) FILTER (level = 'paid') / nullif(plays, 0) AS paid_share
FROM (SELECT artist_id, count(DISTINCT song_id) AS songs FROM staging_songs GROUP BY artist_id)
LEFT JOIN (
    SELECT *, count(DISTINCT start_time::DATE) OVER (PARTITION BY artist_id, userid) AS days
    FROM matched_plays
) USING (artist_id)
GROUP BY artist_id, songs
