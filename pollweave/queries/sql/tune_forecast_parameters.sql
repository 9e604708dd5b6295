WITH scores AS (
    SELECT parameters, (count_alpha, avg_alpha, mix) AS preference, count(*) AS geographies,
           avg(100 * (a - b) / (a + b) - gap) AS bias, sqrt(avg((100 * (a - b) / (a + b) - gap) ^ 2)) AS rmse
    FROM sweep_runs JOIN outcome USING (geography)
    WHERE geography <> 'National' AND a + b > 0 AND day = (SELECT max(day) FROM calendar_days)
    GROUP BY ALL
), best AS (
    SELECT arg_min(parameters, preference) FROM scores WHERE rmse <= (SELECT min(rmse) FROM scores) + 1e-9
)
SELECT parameters, geographies, bias, rmse, parameters = (SELECT * FROM best) AS is_best FROM scores
