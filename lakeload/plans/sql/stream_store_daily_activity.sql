WITH items AS (
  SELECT *, CASE event_type WHEN 'order_item_added' THEN 1 ELSE -1 END AS sign, date_diff('microsecond', event_ts, arrival_ts) // 1000000 AS delay
  FROM (SELECT DISTINCT ON (event_id) * FROM stream_events ORDER BY event_id, stream_offset)
  WHERE event_type IN ('order_item_added', 'order_item_removed')
)
SELECT store_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_day, count(*) AS item_events,
  coalesce(sum(sign * quantity), 0) AS net_units, coalesce(sum(sign * quantity * unit_price), 0) AS net_value,
  count(*) FILTER (delay > 600) AS late_10m, count(*) FILTER (delay > 3600) AS late_1h, count(*) FILTER (delay > 86400) AS late_1d
FROM items GROUP BY 1, 2
