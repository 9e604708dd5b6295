-- The grid's mixes.
SELECT unnest(range(15, 36, 2)) / 10 AS mix
