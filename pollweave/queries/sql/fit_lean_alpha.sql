WITH scores AS (
    SELECT alpha_pct::INT AS alpha_pct, count(*) AS predictions,
           sqrt(avg((list_reduce(leans[:-2], lambda y, x: y + alpha_pct / 100 * (x - y)) - lean) ^ 2)) AS rmse
    FROM past_leans, range(1, 101) AS alphas(alpha_pct)
    WHERE len(leans) > 1
    GROUP BY 1
)
SELECT *, alpha_pct = (SELECT min(alpha_pct) FROM scores WHERE rmse <= (SELECT min(rmse) FROM scores) + 1e-9) AS is_best
FROM scores
