WITH daily_average AS (
    SELECT * FROM weighted_daily_shares
), scan_leans AS (
    SELECT geography, state_lean_factor_dem AS dem_factor, state_lean_factor_gop AS gop_factor FROM partisan_leans
)
SELECT geography, day, avg(a) AS a_mean, min(a) AS a_min, max(a) AS a_max,
       avg(b) AS b_mean, min(b) AS b_min, max(b) AS b_max
FROM {sweep_runs given daily_average, scan_leans}
GROUP BY ALL
