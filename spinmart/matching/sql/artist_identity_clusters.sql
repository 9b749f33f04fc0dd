WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name FROM staging_songs
), reach (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT reach.artist_id, namesake.artist_id
    FROM reach
    JOIN credits ON credits.artist_id = reached
    JOIN credits AS namesake USING (name)
)
SELECT artist_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY artist_id
