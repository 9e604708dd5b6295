WITH weighted AS (
    WITH daily_average AS (SELECT * FROM weighted_daily_shares)
    SELECT * FROM {forecast given daily_average}
)
SELECT geography, day, w.a AS a_weighted, w.b AS b_weighted, p.a - p.b AS margin_plain,
       w.a - w.b - margin_plain AS shift
FROM forecast p JOIN weighted w USING (geography, day)
