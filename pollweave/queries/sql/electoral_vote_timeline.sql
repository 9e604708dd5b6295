SELECT day, coalesce(rating, 'unrated') AS rating, count(*) AS geographies, sum(ec)::BIGINT AS ec
FROM (SELECT DISTINCT day FROM trend_summary)
CROSS JOIN scan_allocations
LEFT JOIN rated_trend USING (day, geography)
GROUP BY 1, 2
