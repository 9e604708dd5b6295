WITH answered AS (
    SELECT geography, count(*) AS n FROM campaign_polls GROUP BY ALL
), paired AS (
    SELECT geography, count(DISTINCT question_id) AS n, min(mid_date) AS first_date, max(mid_date) AS last_date
    FROM head_to_head
    GROUP BY ALL
)
SELECT geography, coalesce(answered.n, 0) AS answer_rows, coalesce(paired.n, 0) AS questions, first_date, last_date,
       dem_factor IS NOT NULL AS has_lean, ec,
       CASE WHEN answer_rows = 0 THEN 'unpolled' WHEN questions = 0 THEN 'no_head_to_head'
            WHEN has_lean OR geography = 'National' THEN 'modelled' ELSE 'no_lean' END AS status
FROM answered
FULL JOIN paired USING (geography)
FULL JOIN scan_leans USING (geography)
FULL JOIN scan_allocations USING (geography)
