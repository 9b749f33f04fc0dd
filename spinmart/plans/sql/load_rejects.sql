-- uses: checked_lines
SELECT * EXCLUDE (v) FROM checked_lines WHERE reason IS NOT NULL
