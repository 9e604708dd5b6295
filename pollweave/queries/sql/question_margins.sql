SELECT geography, question_id, row_number() OVER (PARTITION BY geography ORDER BY x.mid_date, question_id) AS position,
       x.mid_date, x.poll_id, x.pollster_id, x.population, x.sample_size,
       x.pct AS a, y.pct AS b, x.pct - y.pct AS margin
FROM head_to_head x JOIN head_to_head y USING (geography, question_id)
WHERE x.answer = 'Alderwick' AND y.answer = 'Brannoch' AND x.pct IS NOT NULL AND y.pct IS NOT NULL
