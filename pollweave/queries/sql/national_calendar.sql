SELECT day, count(pct) FILTER (geography = 'National') AS national_questions,
       count(pct) FILTER (geography <> 'National') AS state_questions,
       count(DISTINCT geography) FILTER (geography <> 'National' AND pct IS NOT NULL) AS states_polled
FROM calendar_days LEFT JOIN head_to_head ON mid_date = day AND answer = 'Alderwick'
GROUP BY day
