-- uses: fact_rows, dim_user, dim_artist, dim_time
SELECT start_time, hour, weekday, user_id, fact_rows.level, session_id, gender,
       dim_user.level AS current_level, song_id, artist_id, title, song_year, duration,
       name AS artist_name
FROM fact_rows
JOIN dim_time USING (start_time)
JOIN dim_user USING (user_id)
LEFT JOIN dim_artist USING (artist_id)
LEFT JOIN (
    SELECT DISTINCT ON (song_id) song_id, title, year AS song_year, duration
    FROM staging_songs
    ORDER BY song_id, title, year, duration
) USING (song_id)
