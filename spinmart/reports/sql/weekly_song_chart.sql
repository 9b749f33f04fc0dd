-- uses: matched_plays
WITH chart AS (
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start
                               ORDER BY listeners DESC, plays DESC, song_id))
               ::INT AS place,
           song_id, listeners, plays
    FROM (
        SELECT date_trunc('week', start_time)::DATE AS week_start, song_id,
               count(DISTINCT userid) AS listeners, count(*) AS plays
        FROM matched_plays
        GROUP BY ALL
    )
    QUALIFY place <= 20
)
SELECT *,
       (SELECT place FROM chart WHERE song_id = c.song_id AND week_start = c.week_start - 7)
           AS previous_place,
       (SELECT count(*)::INT FROM chart WHERE song_id = c.song_id AND week_start <= c.week_start)
           AS weeks_on_chart
FROM chart AS c
