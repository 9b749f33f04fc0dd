-- uses: all_events as staging_events, all_songs as staging_songs, star_rows
SELECT * FROM star_rows
