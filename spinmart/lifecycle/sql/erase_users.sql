-- uses: daily_table_counts as earlier, unerased_table_counts as later
SELECT earlier.table_name, earlier.day, earlier.row_count AS count_before,
       coalesce(later.row_count, 0) AS count_after, coalesce(later.users, 0) AS users_after
FROM earlier
LEFT JOIN later
    ON earlier.table_name = later.table_name AND earlier.day IS NOT DISTINCT FROM later.day
