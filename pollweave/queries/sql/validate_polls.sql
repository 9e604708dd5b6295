WITH judged AS (
    SELECT [question_id IS NULL, answer IS NULL, start_date IS NULL, end_date IS NULL,
            coalesce(end_date < start_date, false),
            coalesce(pct < 0 OR pct > 100, true),
            coalesce(sample_size <= 0, true),
            geography <> 'National' AND geography NOT IN (SELECT geography FROM scan_leans),
            question_id IS NOT NULL AND answer IS NOT NULL
                AND count(*) OVER (PARTITION BY question_id, answer) > 1] AS fails
    FROM placed_polls
)
SELECT check_name,
       (SELECT count(*) FROM judged WHERE coalesce(fails[n], list_bool_or(fails))) AS failed,
       (SELECT count(*) FROM polls) AS checked
FROM unnest(['no_question_id', 'no_answer', 'bad_start_date', 'bad_end_date', 'reversed_dates', 'bad_pct',
             'bad_sample_size', 'unknown_state', 'repeated_answer', 'any']) WITH ORDINALITY AS checks(check_name, n)
