SELECT geography, mid_date,
       avg(pct) FILTER (answer = 'Alderwick') AS a,
       avg(pct) FILTER (answer = 'Brannoch') AS b,
       CASE WHEN bool_or(answer = 'Alderwick') THEN count(pct) FILTER (answer = 'Alderwick') END AS poll_count
FROM head_to_head
GROUP BY ALL
