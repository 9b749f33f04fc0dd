-- Every value of the two staging tables as text, one row per table row and column. An empty table
-- still names its columns, in rows where `is_row` is null.
SELECT 'staging_events' AS table_name, *
FROM (
    SELECT COLUMNS(staged.*)::VARCHAR
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM staging_events) AS staged ON true
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
UNION ALL
SELECT 'staging_songs', *
FROM (
    SELECT COLUMNS(staged.*)::VARCHAR
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM staging_songs) AS staged ON true
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
