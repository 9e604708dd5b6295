WITH polls AS (
    -- The model date and net estimate take the places of a poll's dates and share.
    SELECT field['state'] AS state, field['model_date'] AS start_date, field['model_date'] AS end_date,
           NULL::VARCHAR AS election_date, NULL::DOUBLE AS sample_size,
           try_cast(field['approve_estimate'] AS DOUBLE) - try_cast(field['disapprove_estimate'] AS DOUBLE) AS pct
    FROM feed_records JOIN ingest_feeds USING (fetch_id)
    WHERE accepted AND feed = 'leader_approval_topline'
), published AS (
    SELECT geography, mid_date AS day, avg(pct) AS published_net FROM {placed_polls given polls} GROUP BY ALL
)
SELECT geography, day, net, published_net, net - published_net AS gap
FROM published LEFT JOIN (SELECT * FROM approval_trend WHERE feed = 'leader_approval_polls') USING (geography, day)
WHERE day IS NOT NULL AND published_net IS NOT NULL
