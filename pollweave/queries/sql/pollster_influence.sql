WITH owned AS (
    SELECT *, max(pollster_id) FILTER (answer = 'Alderwick') OVER (PARTITION BY question_id) AS owner
    FROM head_to_head
    WHERE geography = 'National'
), owners AS (
    SELECT owner AS series, count(DISTINCT question_id) AS questions FROM owned WHERE owner IS NOT NULL GROUP BY 1
), gapped_series AS (
    SELECT series, questions, day,
           avg(pct) FILTER (answer = 'Alderwick') AS a, avg(pct) FILTER (answer = 'Brannoch') AS b
    FROM owners CROSS JOIN calendar_days LEFT JOIN owned ON mid_date = day AND owner IS DISTINCT FROM series
    GROUP BY ALL
), shifts AS (
    SELECT series, questions, day, reduced.a - reduced.b - margin AS shift
    FROM {smoothed_series given gapped_series} reduced JOIN national_trend USING (day)
)
SELECT series AS pollster_id, questions, arg_max(shift, day) AS last_shift, avg(shift) AS mean_shift,
       max(abs(shift)) AS max_abs_shift
FROM shifts
GROUP BY ALL
