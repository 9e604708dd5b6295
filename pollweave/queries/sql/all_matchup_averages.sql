SELECT geography, answers[1] AS answer_a, answers[2] AS answer_b, mid_date,
       avg(pct) FILTER (answer = answers[1]) AS a,
       avg(pct) FILTER (answer = answers[2]) AS b,
       CASE WHEN bool_or(answer = answers[1]) THEN count(pct) FILTER (answer = answers[1]) END AS poll_count
FROM campaign_polls JOIN question_sizes USING (geography, question_id)
WHERE row_count = 2 AND len(answers) = 2
GROUP BY ALL
