WITH snapshots AS (
    SELECT fetch_id, row_number() OVER (ORDER BY fetched_at, fetch_id) AS n
    FROM feed_fetches
    WHERE feed = 'race_polls' AND status_code = 200
), held AS (
    SELECT question_id, answer, n, max(pct) AS pct
    FROM scan_polls JOIN snapshots USING (fetch_id)
    WHERE question_id IS NOT NULL AND answer IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT question_id, answer, pct, min(n) AS first_n, max(n) AS last_n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY question_id, answer, pct ORDER BY n) AS island FROM held)
    GROUP BY question_id, answer, pct, island
)
SELECT s.question_id, s.answer, opening.fetch_id AS from_fetch_id, closing.fetch_id AS to_fetch_id, s.pct,
       CASE WHEN earlier.n IS NULL THEN 'added' ELSE 'changed' END AS opened_by,
       CASE WHEN later.n IS NOT NULL THEN 'changed' WHEN closing.n IS NOT NULL THEN 'removed' END AS closed_by
FROM stretches s
JOIN snapshots opening ON opening.n = first_n
LEFT JOIN snapshots closing ON closing.n = last_n + 1
LEFT JOIN held earlier ON (earlier.question_id, earlier.answer, earlier.n) = (s.question_id, s.answer, first_n - 1)
LEFT JOIN held later ON (later.question_id, later.answer, later.n) = (s.question_id, s.answer, last_n + 1)
