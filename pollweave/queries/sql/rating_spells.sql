WITH numbered AS (
    SELECT geography, day, coalesce(rating, 'unrated') AS rating,
           row_number() OVER (PARTITION BY geography ORDER BY day)
               - row_number() OVER (PARTITION BY geography, rating ORDER BY day) AS island
    FROM rated_trend
)
SELECT geography, min(day) AS first_day, max(day) AS last_day, count(*) AS days, rating,
       lag(rating) OVER (PARTITION BY geography ORDER BY min(day)) AS previous_rating
FROM numbered
GROUP BY geography, rating, island
