-- Every spelling of a date in the polls.
SELECT DISTINCT unnest([start_date, end_date, election_date]) AS text FROM polls
