-- Longest text and over-width rows of every declared text column.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 20 AS width,
       CAST(max(length(rtrim(customer_id, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(customer_id, ' ')) > 20) AS BIGINT) AS failure_count
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'first_name' AS column_name, 100 AS width,
       CAST(max(length(rtrim(first_name, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(first_name, ' ')) > 100) AS BIGINT) AS failure_count
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'last_name' AS column_name, 100 AS width,
       CAST(max(length(rtrim(last_name, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(last_name, ' ')) > 100) AS BIGINT) AS failure_count
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, 255 AS width,
       CAST(max(length(rtrim(email, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(email, ' ')) > 255) AS BIGINT) AS failure_count
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'phone' AS column_name, 50 AS width,
       CAST(max(length(rtrim(phone, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(phone, ' ')) > 50) AS BIGINT) AS failure_count
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, 100 AS width,
       CAST(max(length(rtrim(city, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(city, ' ')) > 100) AS BIGINT) AS failure_count
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'loyalty_tier' AS column_name, 20 AS width,
       CAST(max(length(rtrim(loyalty_tier, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(loyalty_tier, ' ')) > 20) AS BIGINT) AS failure_count
FROM customers
UNION ALL
SELECT 'retail_orders' AS table_name, 'order_id' AS column_name, 20 AS width,
       CAST(max(length(rtrim(order_id, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(order_id, ' ')) > 20) AS BIGINT) AS failure_count
FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'customer_id' AS column_name, 20 AS width,
       CAST(max(length(rtrim(customer_id, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(customer_id, ' ')) > 20) AS BIGINT) AS failure_count
FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'store_id' AS column_name, 20 AS width,
       CAST(max(length(rtrim(store_id, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(store_id, ' ')) > 20) AS BIGINT) AS failure_count
FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'status' AS column_name, 20 AS width,
       CAST(max(length(rtrim(status, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(status, ' ')) > 20) AS BIGINT) AS failure_count
FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'channel' AS column_name, 20 AS width,
       CAST(max(length(rtrim(channel, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(channel, ' ')) > 20) AS BIGINT) AS failure_count
FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'promo_id' AS column_name, 20 AS width,
       CAST(max(length(rtrim(promo_id, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(promo_id, ' ')) > 20) AS BIGINT) AS failure_count
FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'currency_code' AS column_name, 3 AS width,
       CAST(max(length(rtrim(currency_code, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(currency_code, ' ')) > 3) AS BIGINT) AS failure_count
FROM retail_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 30 AS width,
       CAST(max(length(rtrim(order_item_id, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(order_item_id, ' ')) > 30) AS BIGINT) AS failure_count
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 20 AS width,
       CAST(max(length(rtrim(order_id, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(order_id, ' ')) > 20) AS BIGINT) AS failure_count
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 20 AS width,
       CAST(max(length(rtrim(product_id, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(product_id, ' ')) > 20) AS BIGINT) AS failure_count
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'currency_code' AS column_name, 3 AS width,
       CAST(max(length(rtrim(currency_code, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(currency_code, ' ')) > 3) AS BIGINT) AS failure_count
FROM order_items
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS column_name, 30 AS width,
       CAST(max(length(rtrim(payment_id, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(payment_id, ' ')) > 30) AS BIGINT) AS failure_count
FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, 20 AS width,
       CAST(max(length(rtrim(order_id, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(order_id, ' ')) > 20) AS BIGINT) AS failure_count
FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_method' AS column_name, 30 AS width,
       CAST(max(length(rtrim(payment_method, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(payment_method, ' ')) > 30) AS BIGINT) AS failure_count
FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_status' AS column_name, 20 AS width,
       CAST(max(length(rtrim(payment_status, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(payment_status, ' ')) > 20) AS BIGINT) AS failure_count
FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'currency_code' AS column_name, 3 AS width,
       CAST(max(length(rtrim(currency_code, ' '))) AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE length(rtrim(currency_code, ' ')) > 3) AS BIGINT) AS failure_count
FROM payments
