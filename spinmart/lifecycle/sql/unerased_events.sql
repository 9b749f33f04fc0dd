SELECT * FROM staging_events ANTI JOIN erasure_requests USING (userid)
