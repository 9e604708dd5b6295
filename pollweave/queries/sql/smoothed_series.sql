-- The filled series with both values smoothed at strength 0.5.
SELECT * REPLACE (
    list_reduce(list(a) OVER so_far, lambda y, x: (x + y) / 2) AS a,
    list_reduce(list(b) OVER so_far, lambda y, x: (x + y) / 2) AS b)
FROM filled_series
WINDOW so_far AS (PARTITION BY series ORDER BY day)
