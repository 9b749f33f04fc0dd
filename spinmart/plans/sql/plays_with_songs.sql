-- One row per fact row, with every column of its play and of its song row if it has one.
-- uses: complete_plays
SELECT *
FROM complete_plays
LEFT JOIN staging_songs ON song = title
