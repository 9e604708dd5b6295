SELECT series AS geography, day, a, b,
       CASE WHEN day >= min(day) FILTER (poll_count IS NOT NULL) OVER (PARTITION BY series)
            THEN coalesce(poll_count, 0) END AS poll_count
FROM filled_series
