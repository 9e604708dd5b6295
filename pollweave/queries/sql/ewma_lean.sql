SELECT geography, election_year, lean, list_reduce(leans, lambda y, x: 0.77 * x + 0.23 * y) AS ewma_lean FROM past_leans
