WITH ranked AS (
    SELECT day, geography, margin, ec, row_number() OVER in_order AS position,
           (sum(ec) OVER in_order)::BIGINT AS running_ec, sum(ec) OVER (PARTITION BY day) AS total
    FROM rated_trend JOIN scan_allocations USING (geography)
    WHERE margin IS NOT NULL
    WINDOW in_order AS (PARTITION BY day ORDER BY margin DESC, geography)
)
SELECT * EXCLUDE (total),
       coalesce(position = min(position) FILTER (running_ec > total / 2) OVER (PARTITION BY day), false) AS is_tipping
FROM ranked
