-- Primary key nulls, repeats and exact copies per operational table.
SELECT table_name, key_column, CAST(rows AS BIGINT) AS rows, CAST(null_keys AS BIGINT) AS null_keys, CAST(distinct_keys AS BIGINT) AS distinct_keys, CAST(duplicated_keys AS BIGINT) AS duplicated_keys, CAST(duplicate_rows AS BIGINT) AS duplicate_rows, CAST(exact_copies AS BIGINT) AS exact_copies, (null_keys = 0 AND duplicated_keys = 0) AS passed FROM (
SELECT 'customers' AS table_name, 'customer_id' AS key_column,
       (SELECT count(*) FROM customers) AS rows,
       (SELECT count(*) FROM customers WHERE customer_id IS NULL) AS null_keys,
       (SELECT count(DISTINCT customer_id) FROM customers) AS distinct_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS duplicated_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS exact_copies
UNION ALL
SELECT 'retail_orders' AS table_name, 'order_id' AS key_column,
       (SELECT count(*) FROM retail_orders) AS rows,
       (SELECT count(*) FROM retail_orders WHERE order_id IS NULL) AS null_keys,
       (SELECT count(DISTINCT order_id) FROM retail_orders) AS distinct_keys,
       (SELECT count(*) FROM (SELECT order_id FROM retail_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS duplicated_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM retail_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM retail_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_orders)) AS exact_copies
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS key_column,
       (SELECT count(*) FROM order_items) AS rows,
       (SELECT count(*) FROM order_items WHERE order_item_id IS NULL) AS null_keys,
       (SELECT count(DISTINCT order_item_id) FROM order_items) AS distinct_keys,
       (SELECT count(*) FROM (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)) AS duplicated_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS exact_copies
UNION ALL
SELECT 'payments' AS table_name, 'payment_id' AS key_column,
       (SELECT count(*) FROM payments) AS rows,
       (SELECT count(*) FROM payments WHERE payment_id IS NULL) AS null_keys,
       (SELECT count(DISTINCT payment_id) FROM payments) AS distinct_keys,
       (SELECT count(*) FROM (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1)) AS duplicated_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS exact_copies
)
