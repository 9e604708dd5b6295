WITH revised AS (
    WITH polls AS (SELECT * FROM merge_poll_revisions)
    SELECT * FROM {forecast given polls}
)
SELECT geography, day, x.a - x.b AS margin_before, y.a - y.b AS margin_after,
       CASE WHEN x.parameters IS NULL THEN 'added'
            WHEN y.parameters IS NULL THEN 'removed'
            WHEN coalesce(margin_before, margin_after) IS NULL OR abs(margin_before - margin_after) <= 1e-6 THEN 'same'
            ELSE 'changed' END AS status
FROM forecast x FULL JOIN revised y USING (geography, day)
