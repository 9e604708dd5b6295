-- The grid's share smoothing strengths, in percent.
SELECT unnest(range(50, 85, 2))::INT AS avg_alpha_pct
