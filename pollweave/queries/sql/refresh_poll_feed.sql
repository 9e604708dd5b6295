WITH polls AS (
    SELECT * EXCLUDE (fetch_id, file_id, record_no)
    FROM scan_polls
    WHERE fetch_id IN (SELECT fetch_id FROM ingest_feeds)
)
SELECT * FROM {clean_polls given polls}
