SELECT userid, song, level FROM staging_events WHERE page = 'NextSong'
