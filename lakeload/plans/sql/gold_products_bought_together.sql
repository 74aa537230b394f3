WITH held AS (SELECT DISTINCT order_id, product_id FROM {silver_order_items}),
counts AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
  any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(any_value(x.orders) AS DOUBLE) * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts x ON x.product_id = a.product_id
JOIN counts y ON y.product_id = b.product_id
GROUP BY 1, 2
