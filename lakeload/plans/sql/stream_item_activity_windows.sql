-- Item additions, removals and net quantity per store and hourly UTC window, over first deliveries.
WITH f AS (SELECT DISTINCT ON (event_id) * FROM stream_events ORDER BY event_id, stream_offset)
SELECT store_id,
       timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_ts))) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_ts)) + INTERVAL 1 HOUR) AS window_end,
       count(*) FILTER (WHERE event_type = 'order_item_added') AS added_events,
       count(*) FILTER (WHERE event_type = 'order_item_removed') AS removed_events,
       CAST(coalesce(sum(CASE event_type WHEN 'order_item_added' THEN quantity ELSE -quantity END), 0) AS BIGINT) AS net_quantity
FROM f
WHERE event_type IN ('order_item_added', 'order_item_removed')
GROUP BY store_id, time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_ts))
