SELECT song AS title, count(*) AS plays, count(DISTINCT userid) AS listeners, min(ts) AS first_ts,
       max(ts) AS last_ts,
       regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g') IN (
           SELECT regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') FROM staging_songs
       ) AS is_variant
FROM staging_events
WHERE page = 'NextSong' AND song IS NOT NULL AND song NOT IN (SELECT title FROM staging_songs)
GROUP BY song
