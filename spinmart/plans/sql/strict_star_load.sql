-- uses: build_star_schema
WITH stop AS (SELECT min(step) AS failed_step FROM build_star_schema WHERE quarantined > 0)
SELECT step, table_name,
       CASE WHEN step = failed_step THEN 'failed'
            WHEN step > failed_step THEN 'not_run'
            ELSE 'loaded'
       END AS status,
       quarantined AS offending_rows,
       if(status = 'loaded', row_count, 0) AS row_count
FROM build_star_schema, stop
