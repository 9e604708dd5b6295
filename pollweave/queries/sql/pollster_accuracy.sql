SELECT pollster_id, count(*) AS questions, count(DISTINCT geography) AS geographies,
       avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse
FROM (SELECT *, 100 * (a - b) / (a + b) - gap AS miss FROM question_margins JOIN outcome USING (geography))
WHERE mid_date BETWEEN DATE '2024-10-15' AND DATE '2024-11-04' AND pollster_id IS NOT NULL AND a + b > 0
GROUP BY pollster_id
