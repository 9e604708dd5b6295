SELECT * EXCLUDE (state, pollster_id, methodology, notes, created_at) FROM campaign_polls
