SELECT repair_id AS line_id, '' AS file_path, submitted_at AS delivered_at, raw_line
FROM log_repairs
