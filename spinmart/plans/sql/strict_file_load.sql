-- uses: checked_lines
SELECT file_path, count(*) AS line_count, count(reason) AS bad_lines,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line,
       if(bad_lines = 0, 'loaded', 'refused') AS status,
       if(bad_lines = 0, count(source), 0) AS rows_loaded
FROM log_lines
LEFT JOIN (SELECT source, line_id, reason FROM checked_lines WHERE source = 'logs') USING (line_id)
GROUP BY file_path
