SELECT * EXCLUDE (batch_date) FROM new_events
