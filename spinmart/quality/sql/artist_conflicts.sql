SELECT artist_id, count(*) AS song_rows,
       count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
           AS versions,
       count(DISTINCT [artist_name]) AS names, count(DISTINCT [artist_location]) AS locations,
       count(DISTINCT [artist_latitude, artist_longitude]) AS positions
FROM staging_songs
GROUP BY artist_id
HAVING versions > 1
