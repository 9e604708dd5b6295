SELECT * FROM polls ANTI JOIN winning_revisions USING (question_id, answer)
UNION ALL BY NAME
SELECT * EXCLUDE (revision_id, revised_at, withdrawn) FROM winning_revisions WHERE NOT withdrawn
