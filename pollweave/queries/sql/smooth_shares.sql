SELECT geography, avg_alpha_pct, day,
       list_reduce(a_so_far, lambda y, x: y + avg_alpha_pct / 100 * (x - y)) AS a,
       list_reduce(b_so_far, lambda y, x: y + avg_alpha_pct / 100 * (x - y)) AS b
FROM (
    SELECT geography, day, list(a) OVER so_far AS a_so_far, list(b) OVER so_far AS b_so_far
    FROM fill_daily_series
    WINDOW so_far AS (PARTITION BY geography ORDER BY day)
) CROSS JOIN avg_alphas
