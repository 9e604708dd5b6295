-- The cleaned polls with their geography and fieldwork midpoint, before the cutoff.
SELECT CASE WHEN state IS NULL OR lower(trim(state, ' ')) IN ('', 'national') THEN 'National'
            ELSE lower(trim(state, ' ')) END AS geography,
       least(start_date, end_date) + (abs(end_date - start_date) // 2)::INT AS mid_date,
       *
FROM clean_polls
