-- The typed event of every accepted log line, with the line it came from.
-- uses: checked_lines
SELECT line_id, file_path, v['artist'] AS artist, v['auth'] AS auth, v['firstname'] AS firstname,
       v['gender'] AS gender, TRY_CAST(v['iteminsession'] AS INT) AS iteminsession,
       v['lastname'] AS lastname, TRY_CAST(v['length'] AS DOUBLE) AS length, v['level'] AS level,
       v['location'] AS location, v['method'] AS method, v['page'] AS page,
       TRY_CAST(v['registration'] AS BIGINT) AS registration,
       TRY_CAST(v['sessionid'] AS BIGINT) AS sessionid, v['song'] AS song,
       TRY_CAST(v['status'] AS INT) AS status, TRY_CAST(v['ts'] AS BIGINT) AS ts,
       v['useragent'] AS useragent, TRY_CAST(v['userid'] AS BIGINT) AS userid
FROM checked_lines
WHERE source = 'logs' AND reason IS NULL
