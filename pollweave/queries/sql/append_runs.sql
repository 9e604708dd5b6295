SELECT state, coalesce(parameters, '') AS parameters, count(*) AS row_count,
       min(run_date) AS first_date, max(run_date) AS last_date,
       avg(a_avg) FILTER (isfinite(a_avg)) AS a_mean, avg(b_avg) FILTER (isfinite(b_avg)) AS b_mean
FROM (SELECT * FROM archived_runs UNION ALL SELECT * FROM forecast)
GROUP BY 1, 2
