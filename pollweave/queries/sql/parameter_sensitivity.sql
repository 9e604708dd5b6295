WITH settings AS (
    UNPIVOT (SELECT * FROM sweep_runs WHERE day = (SELECT max(day) FROM calendar_days) AND a - b IS NOT NULL)
    ON count_alpha, avg_alpha, mix INTO NAME parameter_name VALUE setting
)
SELECT geography, parameter_name, round(100 * setting)::INT AS value_pct, count(*) AS runs,
       avg(a - b) AS margin_mean, min(a - b) AS margin_min, max(a - b) AS margin_max,
       avg(a - b) - any_value(overall) AS effect
FROM settings JOIN (SELECT geography, avg(a - b) AS overall FROM settings GROUP BY 1) USING (geography)
GROUP BY 1, 2, 3
