SELECT * EXCLUDE (coarse_reason, stored_in) FROM ${judged_events} WHERE quality_status = 'invalid'
