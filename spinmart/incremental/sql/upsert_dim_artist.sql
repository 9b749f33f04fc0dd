-- uses: all_songs
SELECT DISTINCT ON (artist_id)
       artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude, batch_date AS last_batch,
       artist_id NOT IN (SELECT artist_id FROM staging_songs) AS is_new
FROM all_songs
ORDER BY artist_id, batch_date DESC NULLS LAST, name, location, latitude, longitude
