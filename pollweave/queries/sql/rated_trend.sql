-- Each day's smoothed shares, margin and rating.
SELECT geography, day, a_smooth AS a, b_smooth AS b, a - b AS margin,
       CASE WHEN margin >= 20 THEN 'safe A' WHEN margin >= 10 THEN 'likely A' WHEN margin >= 3 THEN 'lean A'
            WHEN margin > -3 THEN 'toss-up'
            WHEN margin > -10 THEN 'lean B' WHEN margin > -20 THEN 'likely B' WHEN margin <= -20 THEN 'safe B'
       END AS rating
FROM trend_summary
