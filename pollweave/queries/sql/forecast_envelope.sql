WITH archived_runs AS (SELECT geography AS state, day AS run_date, a AS a_avg, b AS b_avg FROM sweep_runs)
SELECT * FROM {trend_summary given archived_runs}
