WITH counted AS (
    SELECT state, parameters, (SELECT count(DISTINCT run_date) FROM archived_runs) AS expected_days,
           count(DISTINCT run_date) AS days, count(run_date) - count(DISTINCT run_date) AS extra_rows
    FROM (SELECT DISTINCT state FROM archived_runs)
    CROSS JOIN (SELECT DISTINCT parameters FROM archived_runs WHERE parameters IS NOT NULL)
    LEFT JOIN archived_runs USING (state, parameters)
    GROUP BY state, parameters
)
SELECT *, CASE WHEN days = 0 THEN 'missing' WHEN days < expected_days THEN 'short'
               WHEN extra_rows > 0 THEN 'repeated' ELSE 'complete' END AS status
FROM counted
