WITH full_field AS (
    SELECT geography, max(poll_id) FILTER (answer = 'Alderwick') AS poll_id,
           max(pct) FILTER (answer = 'Alderwick') - max(pct) FILTER (answer = 'Brannoch') AS margin,
           coalesce(sum(pct) FILTER (answer NOT IN ('Alderwick', 'Brannoch')), 0) AS minor
    FROM campaign_polls
    WHERE question_id IS NOT NULL
    GROUP BY geography, question_id
    HAVING count(*) >= 3 AND count(DISTINCT answer) = count(*) AND margin IS NOT NULL
)
SELECT geography, count(*) AS paired_polls, avg(two_way) AS two_way_margin, avg(field) AS field_margin,
       avg(minor) AS minor_share, avg(field - two_way) AS gap
FROM (SELECT geography, poll_id, avg(margin) AS field, avg(minor) AS minor FROM full_field GROUP BY ALL)
JOIN (SELECT geography, poll_id, avg(margin) AS two_way FROM question_margins GROUP BY ALL) USING (geography, poll_id)
GROUP BY geography
