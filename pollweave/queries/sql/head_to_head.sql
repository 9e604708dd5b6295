SELECT geography, question_id, answer, mid_date, poll_id, pollster_id, population, pct, sample_size
FROM campaign_polls JOIN question_sizes USING (geography, question_id)
WHERE is_head_to_head
