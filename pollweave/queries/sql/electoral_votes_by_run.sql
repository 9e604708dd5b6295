SELECT *, (SELECT coalesce(sum(ec), 0)::BIGINT FROM scan_allocations) - ec_a - ec_b AS ec_uncalled
FROM (
    SELECT parameters, day, coalesce(sum(ec) FILTER (a > b), 0)::BIGINT AS ec_a,
           coalesce(sum(ec) FILTER (a <= b), 0)::BIGINT AS ec_b
    FROM sweep_runs LEFT JOIN scan_allocations USING (geography)
    GROUP BY ALL
)
