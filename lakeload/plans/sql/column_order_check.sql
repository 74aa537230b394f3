-- Orders updated before they were placed, with the gap in whole seconds.
SELECT order_id, order_ts, updated_at,
       CAST(trunc(epoch_us(order_ts) - epoch_us(updated_at)) // 1000000 AS BIGINT) AS lag_seconds
FROM retail_orders
WHERE updated_at < order_ts
