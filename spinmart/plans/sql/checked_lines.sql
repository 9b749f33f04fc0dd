-- Every non-blank line with its values as text by column name, and its first fault if it has one.
-- uses: json_entries
WITH layout (source, names) AS (
    VALUES ('logs', ['artist', 'auth', 'firstname', 'gender', 'iteminsession', 'lastname', 'length',
                     'level', 'location', 'method', 'page', 'registration', 'sessionid', 'song',
                     'status', 'ts', 'useragent', 'userid']),
           ('songs', ['artist_id', 'artist_latitude', 'artist_location', 'artist_longitude',
                      'artist_name', 'duration', 'num_songs', 'song_id', 'title', 'year'])
), columns AS (
    SELECT source, name, column_no,
           if(source = 'logs', json_path, '$[''' || name || ''']') AS path,
           CASE WHEN name IN ('iteminsession', 'status', 'num_songs', 'year') THEN 2 ** 31
                WHEN name IN ('registration', 'sessionid', 'ts', 'userid') THEN 2 ** 63
           END AS integer_range,
           name IN ('length', 'artist_latitude', 'artist_longitude', 'duration') AS is_real,
           name IN ('artist_id', 'artist_name', 'song_id', 'title') AS is_required
    FROM layout, unnest(names) WITH ORDINALITY AS listed (name, column_no)
    LEFT JOIN log_paths USING (column_no)
), lines AS (
    SELECT *, if(json_valid(raw_line), json_type(raw_line) = 'OBJECT', false) AS ok
    FROM (SELECT 'logs' AS source, * FROM log_lines UNION ALL SELECT 'songs', * FROM song_lines)
    WHERE regexp_matches(raw_line, '\S')
), cells AS (
    SELECT source, line_id, file_path, raw_line, ok, name, column_no, text,
           TRY_CAST(text AS DOUBLE) AS number,
           (is_real OR integer_range IS NOT NULL) AND trim(text, ' ') <> '' AND (
               NOT regexp_full_match(text, ' *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *')
               OR NOT isfinite(number) OR (NOT is_real AND number <> floor(number))
               OR number < -integer_range OR number >= integer_range
           ) AS is_bad,
           is_required AND text IS NULL AS is_missing
    FROM lines
    JOIN columns USING (source)
    LEFT JOIN (SELECT source, line_id, '$[''' || json_key || ''']' AS path, text FROM json_entries)
        USING (source, line_id, path)
)
SELECT source, line_id, file_path,
       CASE WHEN NOT ok THEN 'malformed'
            WHEN bool_or(is_bad) THEN 'bad_value'
            WHEN bool_or(is_missing) THEN 'missing_required'
       END AS reason,
       coalesce(arg_min(name, column_no) FILTER (is_bad),
                arg_min(name, column_no) FILTER (ok AND is_missing)) AS column_name,
       raw_line,
       map_from_entries(list((name, text))) AS v
FROM cells
GROUP BY source, line_id, file_path, raw_line, ok
