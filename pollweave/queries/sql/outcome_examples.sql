-- The states that the outcome model learns from, with their features and result.
SELECT geography, a - b AS forecast_margin, poll_margin, ewma_lean, gap AS actual_gap
FROM forecast
JOIN (SELECT geography, avg(margin) AS poll_margin FROM question_margins GROUP BY 1) USING (geography)
JOIN scan_leans USING (geography)
JOIN outcome USING (geography)
WHERE day = (SELECT max(day) FROM calendar_days) AND forecast_margin IS NOT NULL AND ewma_lean IS NOT NULL
