-- The revision that decides each answer.
SELECT *
FROM poll_revisions
WHERE question_id IS NOT NULL AND answer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY question_id, answer ORDER BY revised_at DESC, revision_id DESC) = 1
