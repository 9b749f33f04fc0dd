SELECT *, count(*) AS copies FROM staging_events GROUP BY ALL
