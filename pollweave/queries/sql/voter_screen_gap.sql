SELECT geography, count(*) AS paired_polls, avg(lv) AS lv_margin, avg(rv) AS rv_margin, avg(lv - rv) AS gap
FROM (
    SELECT geography, poll_id,
           avg(margin) FILTER (population = 'lv') AS lv, avg(margin) FILTER (population = 'rv') AS rv
    FROM question_margins
    GROUP BY ALL
)
WHERE poll_id IS NOT NULL AND lv IS NOT NULL AND rv IS NOT NULL
GROUP BY geography
