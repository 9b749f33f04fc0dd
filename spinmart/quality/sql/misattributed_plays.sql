-- uses: matched_plays
SELECT artist_id, count(*) AS fact_rows,
       count(*) FILTER (
           regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g')
               <> regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g')
       ) AS borrowed_rows
FROM matched_plays
WHERE artist IS NOT NULL
GROUP BY artist_id
HAVING borrowed_rows > 0
