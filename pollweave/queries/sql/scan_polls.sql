WITH parsed AS (
    SELECT *,
           list_transform([field['poll_id'], field['question_id'], field['candidate_id']], lambda text:
               CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN try_cast(text AS BIGINT) END) AS ids,
           list_transform([field['pct'], field['sample_size']], lambda text:
               CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END) AS numbers
    FROM feed_records JOIN feed_fetches USING (fetch_id)
    WHERE accepted AND feed = 'race_polls' AND status_code = 200
)
SELECT fetch_id, file_id, record_no, ids[1] AS poll_id, ids[2] AS question_id, field['state'] AS state,
       field['start_date'] AS start_date, field['end_date'] AS end_date, field['answer'] AS answer,
       numbers[1] AS pct, numbers[2] AS sample_size, field['population'] AS population,
       field['subpopulation'] AS subpopulation, field['population_full'] AS population_full,
       field['election_date'] AS election_date, field['party'] AS party, ids[3] AS candidate_id,
       field['candidate_name'] AS candidate_name, field['url'] AS url
FROM parsed
