WITH polls AS (
    -- The two shares take the places of the poll table's two numbers.
    SELECT feed, field['state'] AS state, field['start_date'] AS start_date, field['end_date'] AS end_date,
           NULL::VARCHAR AS election_date,
           try_cast(field['approve'] AS DOUBLE) AS pct, try_cast(field['disapprove'] AS DOUBLE) AS sample_size
    FROM feed_records JOIN ingest_feeds USING (fetch_id)
    WHERE accepted AND feed IN ('leader_approval_polls', 'deputy_approval_polls')
), daily AS (
    SELECT [feed, geography] AS series, mid_date AS day, count(*) AS n, avg(pct) AS a, avg(sample_size) AS b
    FROM {campaign_polls given polls}
    WHERE pct IS NOT NULL AND sample_size IS NOT NULL
    GROUP BY ALL
), gapped_series AS (
    SELECT *
    FROM (SELECT series, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily GROUP BY 1)
    LEFT JOIN daily USING (series, day)
)
SELECT series[1] AS feed, series[2] AS geography, day, coalesce(n, 0) AS records,
       a AS approve, b AS disapprove, a - b AS net
FROM {smoothed_series given gapped_series}
