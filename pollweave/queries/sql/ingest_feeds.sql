WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY fetched_at DESC, fetch_id DESC) AS age
    FROM feed_fetches
), copies AS (
    SELECT * FROM attempts WHERE status_code = 200 QUALIFY age = min(age) OVER (PARTITION BY feed)
)
SELECT feed, c.fetch_id, c.fetched_at, c.age IS DISTINCT FROM 1 AS stale,
       (SELECT count(*) FROM feed_files f WHERE f.fetch_id = c.fetch_id) AS files,
       (SELECT count(*) FROM feed_records r WHERE r.fetch_id = c.fetch_id AND accepted) AS records,
       (SELECT count(*) FROM feed_records r WHERE r.fetch_id = c.fetch_id AND NOT accepted) AS rejected
FROM (SELECT DISTINCT feed FROM feed_fetches) LEFT JOIN copies c USING (feed)
