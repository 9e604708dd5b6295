-- The gapped series with both values interpolated.
WITH anchored AS (
    SELECT *,
           max({'day': day, 'x': a}) FILTER (a IS NOT NULL) OVER behind AS a0,
           min({'day': day, 'x': a}) FILTER (a IS NOT NULL) OVER ahead AS a1,
           max({'day': day, 'x': b}) FILTER (b IS NOT NULL) OVER behind AS b0,
           min({'day': day, 'x': b}) FILTER (b IS NOT NULL) OVER ahead AS b1
    FROM gapped_series
    WINDOW behind AS (PARTITION BY series ORDER BY day), ahead AS (PARTITION BY series ORDER BY day DESC)
)
SELECT * EXCLUDE (a0, a1, b0, b1) REPLACE (
    coalesce(a0.x + (a1.x - a0.x) * (day - a0.day) / nullif(a1.day - a0.day, 0), a0.x, a1.x) AS a,
    coalesce(b0.x + (b1.x - b0.x) * (day - b0.day) / nullif(b1.day - b0.day, 0), b0.x, b1.x) AS b)
FROM anchored
