SELECT p.* REPLACE (
    s.day AS start_date, e.day AS end_date, v.day AS election_date,
    CASE WHEN isfinite(pct) THEN pct END AS pct,
    CASE WHEN isfinite(sample_size) THEN sample_size END AS sample_size)
FROM polls p
LEFT JOIN parsed_dates s ON s.text = p.start_date
LEFT JOIN parsed_dates e ON e.text = p.end_date
LEFT JOIN parsed_dates v ON v.text = p.election_date
