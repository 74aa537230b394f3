-- Daily units and line revenue per product, over lines joined to their orders.
SELECT i.product_id, CAST(o.order_ts AS DATE) AS order_date,
       count(*) AS lines,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(i.line_total), 0) AS DECIMAL(24,2)) AS revenue
FROM order_items i JOIN retail_orders o ON i.order_id = o.order_id
GROUP BY i.product_id, CAST(o.order_ts AS DATE)
