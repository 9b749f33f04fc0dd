-- uses: timed_events
WITH members AS (
    SELECT userid,
           date_trunc('week', make_timestamp(min(registration) // 1000 * 1000000))::DATE
               AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM staging_events
    WHERE userid IS NOT NULL
    GROUP BY userid
)
SELECT cohort_week, ((start_time::DATE - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT userid) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM timed_events
JOIN members USING (userid)
WHERE page = 'NextSong' AND start_time >= cohort_week
GROUP BY cohort_week, weeks_since, cohort_size
