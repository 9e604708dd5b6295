WITH polls AS (SELECT * EXCLUDE (copies) FROM distinct_poll_rows WHERE created_at IS NOT NULL)
SELECT geography, created_at::DATE AS published_on, count(*) AS answers,
       count(*) FILTER (created_at::DATE > end_date + 7) AS late_answers,
       count(*) FILTER (end_date IS NULL) AS undated_answers
FROM {placed_polls given polls}
GROUP BY ALL
