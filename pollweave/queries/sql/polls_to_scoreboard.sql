WITH trend_summary AS (SELECT * FROM forecast_envelope)
SELECT * FROM {scoreboard given trend_summary}
