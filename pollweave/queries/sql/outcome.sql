-- The gaps of the election being forecast.
SELECT geography, gap FROM two_party_gap WHERE election_year = 2024 AND gap IS NOT NULL
