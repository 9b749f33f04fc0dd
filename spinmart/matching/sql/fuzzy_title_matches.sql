-- DuckDB's levenshtein counts bytes, so each pair is first respelled with one byte per character.
WITH pairs AS (
    SELECT artist, song, song_id, title, plays,
           regexp_extract_all(lower(song), '(?s).') AS typed,
           regexp_extract_all(lower(title), '(?s).') AS listed,
           list_intersect(typed, listed) AS alphabet
    FROM (
        SELECT artist, song, count(*) AS plays
        FROM staging_events
        WHERE page = 'NextSong' AND song NOT IN (SELECT title FROM staging_songs)
        GROUP BY artist, song
    )
    JOIN staging_songs ON lower(artist) = lower(artist_name)
    WHERE abs(length(lower(song)) - length(lower(title))) <= 2
)
SELECT DISTINCT ON (artist, song) artist, song, song_id, title, distance, plays
FROM (
    SELECT *, levenshtein(
        array_to_string([chr(coalesce(list_position(alphabet, c), 126)) FOR c IN typed], ''),
        array_to_string([chr(coalesce(list_position(alphabet, c), 127)) FOR c IN listed], '')
    )::INT AS distance
    FROM pairs
)
WHERE distance <= 2
ORDER BY artist, song, distance, song_id, title
