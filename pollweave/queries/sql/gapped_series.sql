-- The daily averages on the calendar, with nulls on unpolled days.
SELECT g.geography AS series, day, a, b, poll_count
FROM (SELECT DISTINCT geography FROM daily_average) g
CROSS JOIN calendar_days
LEFT JOIN daily_average d ON d.geography = g.geography AND d.mid_date = day
