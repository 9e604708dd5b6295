SELECT t.* EXCLUDE (is_last), s.geography IS NOT NULL AS on_board, nullif(state_abbv, '') AS state_abbv, ec, margin,
       rating, label, caption, position, grid_column, grid_row
FROM (SELECT *, day = max(day) OVER (PARTITION BY geography) AS is_last FROM trend_summary) t
LEFT JOIN scoreboard s ON s.geography = t.geography AND is_last
