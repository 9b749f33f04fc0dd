-- The rows of all seven tables after one load.
-- uses: build_star_schema
SELECT 1 AS step, 'staging_events' AS table_name, count(*) AS row_count FROM staging_events
UNION ALL
SELECT 2, 'staging_songs', count(*) FROM staging_songs
UNION ALL
SELECT step + 2, table_name, row_count FROM build_star_schema
