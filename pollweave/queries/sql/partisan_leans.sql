SELECT geography, 2020 AS election_year, upper(geography) AS state, ewma_lean,
       1 + ewma_lean / 100 AS state_lean_factor_dem, 1 - ewma_lean / 100 AS state_lean_factor_gop
FROM (
    SELECT geography, list_reduce(arg_max(leans, election_year), lambda y, x: 0.77 * x + 0.23 * y) AS ewma_lean
    FROM past_leans
    GROUP BY geography
)
