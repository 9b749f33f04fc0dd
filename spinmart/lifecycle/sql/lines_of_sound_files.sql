-- uses: load_rejects
SELECT * FROM log_lines
WHERE file_path NOT IN (SELECT file_path FROM load_rejects WHERE source = 'logs')
