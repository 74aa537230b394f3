-- Rows of every raw table.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'retail_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM retail_orders
UNION ALL
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_items
UNION ALL
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payments
UNION ALL
SELECT 'order_updates' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_updates
UNION ALL
SELECT 'stream_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stream_events
UNION ALL
SELECT 'weather_responses' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM weather_responses
UNION ALL
SELECT 'weather_fallback' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM weather_fallback
UNION ALL
SELECT 'stores' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stores
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'suppliers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM suppliers
UNION ALL
SELECT 'promotions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM promotions
