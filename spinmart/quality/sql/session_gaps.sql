SELECT sessionid AS session_id,
       lag(iteminsession, 1, -1) OVER (PARTITION BY sessionid ORDER BY iteminsession) + 1
           AS first_missing,
       iteminsession - 1 AS last_missing, iteminsession - first_missing AS missing_items
FROM (SELECT DISTINCT sessionid, iteminsession FROM staging_events)
WHERE sessionid IS NOT NULL AND iteminsession >= 0
QUALIFY missing_items > 0
