-- The grid's count smoothing strengths, in percent.
SELECT unnest(range(35, 46))::INT AS count_alpha_pct
