SELECT geography, mid_date, answer, count(*) AS poll_count FROM campaign_polls WHERE answer IS NOT NULL GROUP BY ALL
