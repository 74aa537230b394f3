-- Nulls per mandatory column of the operational tables.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failure_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'first_name' AS column_name, CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS failure_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'last_name' AS column_name, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS failure_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS failure_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'loyalty_tier' AS column_name, CAST(count(*) FILTER (WHERE loyalty_tier IS NULL) AS BIGINT) AS failure_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'join_date' AS column_name, CAST(count(*) FILTER (WHERE join_date IS NULL) AS BIGINT) AS failure_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'active_flag' AS column_name, CAST(count(*) FILTER (WHERE active_flag IS NULL) AS BIGINT) AS failure_count FROM customers
UNION ALL
SELECT 'retail_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'order_ts' AS column_name, CAST(count(*) FILTER (WHERE order_ts IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'subtotal' AS column_name, CAST(count(*) FILTER (WHERE subtotal IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'discount_amount' AS column_name, CAST(count(*) FILTER (WHERE discount_amount IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'tax_amount' AS column_name, CAST(count(*) FILTER (WHERE tax_amount IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'currency_code' AS column_name, CAST(count(*) FILTER (WHERE currency_code IS NULL) AS BIGINT) AS failure_count FROM retail_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS failure_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failure_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failure_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failure_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS failure_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'line_total' AS column_name, CAST(count(*) FILTER (WHERE line_total IS NULL) AS BIGINT) AS failure_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'currency_code' AS column_name, CAST(count(*) FILTER (WHERE currency_code IS NULL) AS BIGINT) AS failure_count FROM order_items
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS failure_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failure_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_ts' AS column_name, CAST(count(*) FILTER (WHERE payment_ts IS NULL) AS BIGINT) AS failure_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_method' AS column_name, CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS failure_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_status' AS column_name, CAST(count(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) AS failure_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS failure_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'currency_code' AS column_name, CAST(count(*) FILTER (WHERE currency_code IS NULL) AS BIGINT) AS failure_count FROM payments
