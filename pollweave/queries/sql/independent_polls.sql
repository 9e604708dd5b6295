WITH RECURSIVE questions AS (
    SELECT m.*, least(start_date, end_date) AS first_day, greatest(start_date, end_date) AS last_day,
           row_number() OVER (
               PARTITION BY geography, m.poll_id, if(m.poll_id IS NULL, question_id, NULL)
               ORDER BY CASE m.population WHEN 'lv' THEN 0 WHEN 'rv' THEN 1 ELSE 2 END, question_id
           ) = 1 AS represents
    FROM question_margins m JOIN prepare_polls p USING (geography, question_id)
    WHERE answer = 'Alderwick'
), waves AS (
    SELECT *, row_number() OVER (
        PARTITION BY geography, pollster_id ORDER BY last_day DESC, first_day DESC, question_id
    ) AS turn
    FROM questions WHERE represents AND pollster_id IS NOT NULL
), walk AS (
    SELECT geography, pollster_id, question_id, turn, true AS kept, first_day AS earliest FROM waves WHERE turn = 1
    UNION ALL
    SELECT w.geography, w.pollster_id, w.question_id, w.turn, last_day < earliest,
           if(last_day < earliest, first_day, earliest)
    FROM walk JOIN waves w ON w.geography = walk.geography AND w.pollster_id = walk.pollster_id AND w.turn = walk.turn + 1
)
SELECT geography, question_id, poll_id, q.pollster_id, first_day, last_day, margin,
       CASE WHEN NOT represents THEN 'same_poll' WHEN NOT kept THEN 'overlap' ELSE 'kept' END AS status
FROM questions q LEFT JOIN walk USING (geography, question_id)
