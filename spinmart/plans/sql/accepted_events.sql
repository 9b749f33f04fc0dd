-- uses: accepted_log_lines
SELECT * EXCLUDE (line_id, file_path) FROM accepted_log_lines
