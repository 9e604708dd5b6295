SELECT geography, day, own.a - own.b AS own_margin, split.margin AS split_margin, weight, f.a - f.b AS margin
FROM forecast f
JOIN smooth_shares own USING (geography, day)
JOIN state_poll_weights USING (geography, day)
JOIN national_split split USING (geography, day)
WHERE avg_alpha_pct = 50 AND count_alpha_pct = 40
