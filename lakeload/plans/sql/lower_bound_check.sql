-- Rows breaking lower bounds, with the smallest value as text.
SELECT 'retail_orders' AS table_name, 'subtotal' AS column_name, '>= 0' AS bound,
       CAST(count(*) FILTER (WHERE NOT (subtotal >= 0)) AS BIGINT) AS failure_count,
       CAST(min(subtotal) AS VARCHAR) AS min_value
FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'discount_amount' AS column_name, '>= 0' AS bound,
       CAST(count(*) FILTER (WHERE NOT (discount_amount >= 0)) AS BIGINT) AS failure_count,
       CAST(min(discount_amount) AS VARCHAR) AS min_value
FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'tax_amount' AS column_name, '>= 0' AS bound,
       CAST(count(*) FILTER (WHERE NOT (tax_amount >= 0)) AS BIGINT) AS failure_count,
       CAST(min(tax_amount) AS VARCHAR) AS min_value
FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'total_amount' AS column_name, '>= 0' AS bound,
       CAST(count(*) FILTER (WHERE NOT (total_amount >= 0)) AS BIGINT) AS failure_count,
       CAST(min(total_amount) AS VARCHAR) AS min_value
FROM retail_orders
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, '> 0' AS bound,
       CAST(count(*) FILTER (WHERE NOT (quantity > 0)) AS BIGINT) AS failure_count,
       CAST(min(quantity) AS VARCHAR) AS min_value
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, '>= 0' AS bound,
       CAST(count(*) FILTER (WHERE NOT (unit_price >= 0)) AS BIGINT) AS failure_count,
       CAST(min(unit_price) AS VARCHAR) AS min_value
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'line_total' AS column_name, '>= 0' AS bound,
       CAST(count(*) FILTER (WHERE NOT (line_total >= 0)) AS BIGINT) AS failure_count,
       CAST(min(line_total) AS VARCHAR) AS min_value
FROM order_items
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, '>= 0' AS bound,
       CAST(count(*) FILTER (WHERE NOT (amount >= 0)) AS BIGINT) AS failure_count,
       CAST(min(amount) AS VARCHAR) AS min_value
FROM payments
