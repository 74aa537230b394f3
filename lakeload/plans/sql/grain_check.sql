-- Rows and distinct grain keys of each dataset with a declared grain.
SELECT dataset, grain, rows, distinct_keys, rows - distinct_keys AS duplicate_rows, (rows > 0 AND rows = distinct_keys) AS passed FROM (
SELECT 'weather_fallback' AS dataset, 'store_id,observed_date' AS grain, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys
FROM (SELECT store_id, observed_date, count(*) AS n FROM weather_fallback GROUP BY store_id, observed_date)
UNION ALL
SELECT 'weather_responses' AS dataset, 'run_id,store_id' AS grain, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys
FROM (SELECT run_id, store_id, count(*) AS n FROM weather_responses GROUP BY run_id, store_id)
UNION ALL
SELECT 'order_updates' AS dataset, 'change_lsn' AS grain, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys
FROM (SELECT change_lsn, count(*) AS n FROM order_updates GROUP BY change_lsn)
UNION ALL
SELECT 'stream_events' AS dataset, 'event_id' AS grain, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys
FROM (SELECT event_id, count(*) AS n FROM stream_events GROUP BY event_id)
)
