WITH polls AS (SELECT * FROM merge_poll_revisions)
SELECT * FROM {daily_average given polls}
