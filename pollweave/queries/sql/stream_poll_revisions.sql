SELECT question_id, answer, revision_id, revised_at, withdrawn, poll_id, state, start_date, end_date, pct, sample_size
FROM winning_revisions
