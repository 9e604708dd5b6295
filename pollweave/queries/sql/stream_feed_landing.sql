SELECT fetch_id, feed,
       (SELECT count(*) FROM feed_files f WHERE f.fetch_id = d.fetch_id) AS files,
       (SELECT count(*) FROM feed_records r WHERE r.fetch_id = d.fetch_id AND accepted) AS records,
       (SELECT count(*) FROM feed_records r WHERE r.fetch_id = d.fetch_id AND NOT accepted) AS rejected,
       EXISTS (SELECT 1 FROM ingest_feeds c WHERE c.fetch_id = d.fetch_id) AS is_current
FROM feed_fetches d
WHERE status_code = 200 AND fetch_id IN (SELECT fetch_id FROM feed_files)
