WITH count_alphas AS (SELECT 40 AS count_alpha_pct),
     avg_alphas AS (SELECT 50 AS avg_alpha_pct),
     mixes AS (SELECT 2.5::DOUBLE AS mix)
SELECT geography, day, a, b, parameters FROM {sweep_runs given count_alphas, avg_alphas, mixes}
