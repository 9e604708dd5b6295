WITH counts AS (
    SELECT geography, day,
           list(poll_count::DOUBLE) FILTER (poll_count IS NOT NULL) OVER (PARTITION BY geography ORDER BY day) AS so_far
    FROM fill_daily_series
    WHERE geography <> 'National'
), smoothed AS (
    SELECT geography, count_alpha_pct, day, list_reduce(so_far, lambda y, n: y + count_alpha_pct / 100 * (n - y)) AS x
    FROM counts CROSS JOIN count_alphas
)
SELECT geography, count_alpha_pct, day, x AS count_ewma,
       2 / pi() * atan(x) AS sat_atan, x * x / (x * x + 1) AS sat_rational, tanh(x) AS sat_tanh, 1 - exp(-x) AS sat_exp,
       (2.5 * sat_tanh + 0.5 * (sat_atan + sat_rational + sat_exp)) / 4 AS weight
FROM smoothed
