-- The daily averages with weighted shares in place of the plain ones.
SELECT d.geography, d.mid_date,
       max(pct) FILTER (answer = 'Alderwick') AS a, max(pct) FILTER (answer = 'Brannoch') AS b, d.poll_count
FROM daily_average d JOIN daily_weighted_average USING (geography, mid_date)
GROUP BY ALL
