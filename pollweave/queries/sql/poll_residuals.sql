SELECT q.geography, q.question_id, q.mid_date, q.pollster_id, q.margin,
       count(p.margin) AS peers, avg(p.margin) AS peer_margin, q.margin - avg(p.margin) AS residual
FROM question_margins q
LEFT JOIN question_margins p
       ON p.geography = q.geography AND p.mid_date BETWEEN q.mid_date - 7 AND q.mid_date + 7
      AND p.pollster_id IS DISTINCT FROM q.pollster_id
GROUP BY 1, 2, 3, 4, 5
