SELECT userid AS user_id, page, song, song_id, artist_id
FROM staging_events
LEFT JOIN staging_songs ON song = title
