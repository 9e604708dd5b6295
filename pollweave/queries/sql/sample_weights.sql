SELECT *, CASE WHEN sample_size >= 0 AND median_size > 0 THEN sqrt(sample_size) / sqrt(median_size) END AS weight,
       pct * weight AS weighted_pct
FROM (
    SELECT geography, question_id, answer, mid_date, pct, sample_size,
           (SELECT median(sample_size) FROM campaign_polls) AS median_size
    FROM campaign_polls
)
