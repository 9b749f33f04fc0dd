-- uses: staged_cells
SELECT table_name, column_name, count(*) FILTER (strlen(value) > 256) AS too_long,
       max(strlen(value))::INT AS max_bytes, too_long = 0 AS passed
FROM staged_cells
WHERE column_name IN ('artist', 'auth', 'firstname', 'gender', 'lastname', 'level', 'location',
                      'method', 'page', 'song', 'useragent', 'artist_id', 'artist_location',
                      'artist_name', 'song_id', 'title')
GROUP BY table_name, column_name
