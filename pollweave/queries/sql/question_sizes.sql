SELECT geography, question_id, count(*) AS row_count, list_sort(list_distinct(list(answer))) AS answers,
       row_count = 2 AND answers = ['Alderwick', 'Brannoch'] AS is_head_to_head
FROM campaign_polls
WHERE question_id IS NOT NULL
GROUP BY geography, question_id
