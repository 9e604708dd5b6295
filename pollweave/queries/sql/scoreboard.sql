SELECT geography, state_abbv, ec, a, b, margin, rating,
       CASE WHEN printf('%.1f', abs(margin)) = '0.0' THEN 'EVEN'
            WHEN margin > 0 THEN printf('A+%.1f', margin) ELSE printf('B+%.1f', -margin) END AS label,
       state_abbv || chr(10) || ec || chr(10) || label AS caption,
       row_number() OVER (ORDER BY abs(margin) NULLS LAST, geography) - 1 AS position,
       position % 7 AS grid_column, 7 - position // 7 AS grid_row
FROM (SELECT * FROM rated_trend QUALIFY day = max(day) OVER (PARTITION BY geography))
JOIN scan_allocations USING (geography)
