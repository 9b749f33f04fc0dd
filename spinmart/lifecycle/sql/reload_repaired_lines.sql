-- uses: load_rejects, accepted_repairs
WITH offers AS (
    SELECT 'logs' AS source, * FROM log_repairs UNION ALL SELECT 'songs', * FROM song_repairs
), loaded AS (
    SELECT line_id, accepted_repairs.*
    FROM offers JOIN accepted_repairs USING (source, repair_id)
    QUALIFY row_number() OVER (PARTITION BY source, line_id ORDER BY submitted_at, repair_id) = 1
)
SELECT source, line_id,
       CASE WHEN repair_id IS NOT NULL THEN 'loaded'
            WHEN offered THEN 'still_rejected'
            ELSE 'no_repair'
       END AS outcome,
       repair_id, if(repair_id IS NULL, reason, NULL) AS reason,
       loaded.* EXCLUDE (source, line_id, repair_id)
FROM load_rejects
LEFT JOIN (SELECT DISTINCT source, line_id, true AS offered FROM offers) USING (source, line_id)
LEFT JOIN loaded USING (source, line_id)
