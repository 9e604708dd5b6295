SELECT column_name, translate(text, '012345678', '999999999') AS spelling, count(*) AS row_count,
       count(*) - count(day) AS unreadable, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT unnest(['start_date', 'end_date', 'election_date']) AS column_name,
           unnest([start_date, end_date, election_date]) AS text
    FROM polls
)
LEFT JOIN parsed_dates USING (text)
GROUP BY ALL
