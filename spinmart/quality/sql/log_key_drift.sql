-- uses: json_entries
SELECT json_key,
       CASE WHEN e.json_type = 'VARCHAR' THEN 'string'
            WHEN e.json_type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(e.json_type)
            ELSE 'number'
       END AS json_type,
       count(*) AS line_count, min(delivered_at) AS first_seen, max(delivered_at) AS last_seen,
       ('$[''' || json_key || ''']') IN (SELECT json_path FROM log_paths) AS mapped
FROM json_entries AS e
WHERE source = 'logs'
GROUP BY 1, 2
