-- The typed row of every repair that would load, by its repair_id.
-- uses: log_repairs_as_lines as log_lines, song_repairs_as_lines as song_lines
-- uses: accepted_log_lines, accepted_song_lines
SELECT 'logs' AS source, line_id AS repair_id, * EXCLUDE (line_id, file_path)
FROM accepted_log_lines
UNION ALL BY NAME
SELECT 'songs' AS source, line_id AS repair_id, * EXCLUDE (line_id) FROM accepted_song_lines
