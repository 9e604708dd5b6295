SELECT event_date, geography, label,
       count(*) FILTER (event_date - mid_date BETWEEN 1 AND 7) AS questions_before,
       count(*) FILTER (mid_date - event_date BETWEEN 1 AND 7) AS questions_after,
       avg(margin) FILTER (event_date - mid_date BETWEEN 1 AND 7) AS margin_before,
       avg(margin) FILTER (mid_date - event_date BETWEEN 1 AND 7) AS margin_after,
       margin_after - margin_before AS shift
FROM calendar_events CROSS JOIN question_margins
GROUP BY 1, 2, 3
