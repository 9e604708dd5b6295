-- Every run of the grid, spelled out.
WITH runs AS (
    SELECT geography, day, count_alpha_pct, avg_alpha_pct, mix, a, b
    FROM smooth_shares CROSS JOIN count_alphas CROSS JOIN mixes
    WHERE geography = 'National'
    UNION ALL
    SELECT own.geography, day, count_alpha_pct, avg_alpha_pct, mix,
           w * own.a + (1 - w) * dem_factor * nation.a, w * own.b + (1 - w) * gop_factor * nation.b
    FROM (
        SELECT *, (mix * sat_tanh + (4 - mix) / 3 * (sat_atan + sat_rational + sat_exp)) / 4 AS w
        FROM state_poll_weights CROSS JOIN mixes
    )
    JOIN smooth_shares own USING (geography, day)
    JOIN scan_leans USING (geography)
    JOIN (SELECT * FROM smooth_shares WHERE geography = 'National') nation USING (day, avg_alpha_pct)
)
SELECT geography, day, a, b, count_alpha_pct / 100 AS count_alpha, avg_alpha_pct / 100 AS avg_alpha, mix,
       concat_ws('-', count_alpha, avg_alpha, mix) AS parameters
FROM runs
