-- Each state's known leans from 1976 to 2020, with those up to each election in order.
SELECT geography, election_year, lean, list(lean) OVER (PARTITION BY geography ORDER BY election_year) AS leans
FROM two_party_gap
WHERE geography <> 'National' AND lean IS NOT NULL AND election_year BETWEEN 1976 AND 2020
