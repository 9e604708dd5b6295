WITH scored AS (
    SELECT day, 100 * (a - b) / (a + b) - gap AS miss, (a > b) = (gap > 0) AS called
    FROM forecast JOIN outcome USING (geography)
    WHERE geography <> 'National' AND a + b > 0
)
SELECT day, count(miss) AS geographies, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse,
       count(*) FILTER (called) AS correct
FROM calendar_days LEFT JOIN scored USING (day)
GROUP BY day
