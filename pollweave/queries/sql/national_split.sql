SELECT geography, day, a * dem_factor AS a_split, b * gop_factor AS b_split, a_split - b_split AS margin,
       geography IN (SELECT geography FROM head_to_head) AS polled
FROM scan_leans CROSS JOIN national_trend
