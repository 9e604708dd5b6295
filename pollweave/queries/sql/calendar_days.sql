-- Every day from the first national poll to the last.
SELECT unnest(generate_series(min(mid_date), max(mid_date), INTERVAL 1 DAY))::DATE AS day
FROM daily_average
WHERE geography = 'National'
