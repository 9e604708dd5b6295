-- Each state with a lean in all six elections from 2000 to 2020, and those leans.
SELECT geography, list(lean ORDER BY election_year) AS profile
FROM past_leans
WHERE election_year IN (2000, 2004, 2008, 2012, 2016, 2020)
GROUP BY geography
HAVING count(*) = 6
