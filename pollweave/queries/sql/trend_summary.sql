WITH daily AS (
    SELECT coalesce(nullif(lower(trim(state, ' ')), 'national'), 'National') AS geography, run_date AS day,
           avg(a) AS a_mean, min(a) AS a_min, max(a) AS a_max, avg(b) AS b_mean, min(b) AS b_min, max(b) AS b_max
    FROM (
        SELECT *, CASE WHEN isfinite(a_avg) THEN a_avg END AS a, CASE WHEN isfinite(b_avg) THEN b_avg END AS b
        FROM archived_runs
    )
    WHERE run_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN count(a_mean) OVER recent = 5 THEN sum(a_mean) OVER recent / 5 END AS a_smooth,
       CASE WHEN count(b_mean) OVER recent = 5 THEN sum(b_mean) OVER recent / 5 END AS b_smooth
FROM daily
WINDOW recent AS (PARTITION BY geography ORDER BY day ROWS 4 PRECEDING)
