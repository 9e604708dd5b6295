SELECT geography, mid_date, answer, sum(pct * weight) / sum(weight) AS pct,
       count(pct) AS poll_count, count(weight) AS weighted_count
FROM (SELECT *, CASE WHEN pct IS NOT NULL AND sample_size > 0 THEN sqrt(sample_size) END AS weight FROM head_to_head)
GROUP BY ALL
