-- Operational row counts and orphaned child rows.
SELECT * FROM (
SELECT 'count' AS report, 'customers' AS name, CAST(count(*) AS BIGINT) AS value FROM customers
UNION ALL
SELECT 'count' AS report, 'retail_orders' AS name, CAST(count(*) AS BIGINT) AS value FROM retail_orders
UNION ALL
SELECT 'count' AS report, 'order_items' AS name, CAST(count(*) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'count' AS report, 'payments' AS name, CAST(count(*) AS BIGINT) AS value FROM payments
UNION ALL
SELECT 'orphan' AS report, 'orders_without_customer' AS name, CAST(count(*) AS BIGINT) AS value
FROM retail_orders c LEFT JOIN (SELECT DISTINCT customer_id AS k FROM customers) p ON c.customer_id = p.k
WHERE p.k IS NULL
UNION ALL
SELECT 'orphan' AS report, 'items_without_order' AS name, CAST(count(*) AS BIGINT) AS value
FROM order_items c LEFT JOIN (SELECT DISTINCT order_id AS k FROM retail_orders) p ON c.order_id = p.k
WHERE p.k IS NULL
UNION ALL
SELECT 'orphan' AS report, 'payments_without_order' AS name, CAST(count(*) AS BIGINT) AS value
FROM payments c LEFT JOIN (SELECT DISTINCT order_id AS k FROM retail_orders) p ON c.order_id = p.k
WHERE p.k IS NULL
) ORDER BY report, name
