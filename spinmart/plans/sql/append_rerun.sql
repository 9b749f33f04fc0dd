-- The second run builds from doubled staging: twice the songs, and four times the title matches.
-- uses: core_table_counts, fact_rows
SELECT 1 AS run_no, table_name, row_count FROM core_table_counts
UNION ALL
SELECT 2, table_name,
       CASE table_name
           WHEN 'fact_songplay' THEN 3 * row_count + 2 * (SELECT count(song_id) FROM fact_rows)
           WHEN 'dim_song' THEN 3 * row_count
           ELSE 2 * row_count
       END
FROM core_table_counts
