-- Final basket per streamed order over first deliveries.
WITH f AS (SELECT DISTINCT ON (event_id) * FROM stream_events ORDER BY event_id, stream_offset)
SELECT order_id,
       count(*) FILTER (WHERE event_type = 'order_item_added') AS items_added,
       count(*) FILTER (WHERE event_type = 'order_item_removed') AS items_removed,
       CAST(coalesce(sum(CASE event_type WHEN 'order_item_added' THEN quantity WHEN 'order_item_removed' THEN -quantity END), 0) AS BIGINT) AS net_quantity,
       CAST(coalesce(sum(CASE event_type WHEN 'order_item_added' THEN quantity * unit_price WHEN 'order_item_removed' THEN -(quantity * unit_price) END), 0) AS DECIMAL(38,2)) AS net_value,
       bool_or(event_type = 'checkout_completed') AS checked_out,
       max(event_ts) AS last_event_ts
FROM f
GROUP BY order_id
