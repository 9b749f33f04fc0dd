-- uses: staged_cells
SELECT table_name, column_name, count(is_row) AS row_count, row_count - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       count(DISTINCT value) AS distinct_values, max(equal_rows) AS top_value_rows
FROM (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS equal_rows
    FROM staged_cells
)
GROUP BY table_name, column_name
