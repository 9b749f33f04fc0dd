-- The top-level entries of every line that is one JSON object. A repeated key's last value counts.
WITH lines AS (
    SELECT 'logs' AS source, * FROM log_lines
    UNION ALL
    SELECT 'songs', * FROM song_lines
), objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS doc FROM lines
)
SELECT source, line_id, delivered_at, entry.key AS json_key, entry.type AS json_type,
       entry.value ->> '$' AS text
FROM objects, json_each(doc) AS entry
WHERE json_type(doc) = 'OBJECT'
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY source, line_id, entry.key)
