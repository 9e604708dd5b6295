WITH fitted AS (
    SELECT geography, count(d.a + n.a) AS days,
           sum(d.a * n.a) / nullif(sum(n.a * n.a) FILTER (d.a IS NOT NULL), 0) AS dem_factor,
           sum(d.b * n.b) / nullif(sum(n.b * n.b) FILTER (d.b IS NOT NULL), 0) AS gop_factor
    FROM daily_average d LEFT JOIN national_trend n ON day = mid_date
    WHERE geography <> 'National'
    GROUP BY geography
)
SELECT fitted.*, 50 * (fitted.dem_factor - fitted.gop_factor) AS implied_lean, implied_lean - ewma_lean AS drift
FROM fitted LEFT JOIN scan_leans USING (geography)
