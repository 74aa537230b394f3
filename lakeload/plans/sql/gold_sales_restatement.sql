WITH latest AS (
  SELECT * EXCLUDE (change_lsn) FROM (
    SELECT * FROM order_updates QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_lsn DESC) = 1)
), merged AS (
  SELECT order_id, store_id, order_ts, status, total_amount, discount_amount FROM latest
  UNION ALL
  SELECT order_id, store_id, order_ts, status, total_amount, discount_amount FROM retail_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
), versions AS (
  SELECT 0 AS after, store_id, order_ts, status, total_amount, discount_amount FROM retail_orders
  UNION ALL
  SELECT 1, store_id, order_ts, status, total_amount, discount_amount FROM merged
), figures AS (
  SELECT store_id, CAST(order_ts AS DATE) AS order_date,
    count(*) FILTER (after = 0) AS orders_before,
    count(*) FILTER (after = 1) AS orders_after,
    count(*) FILTER (after = 0 AND status = 'completed') AS completed_orders_before,
    count(*) FILTER (after = 1 AND status = 'completed') AS completed_orders_after,
    coalesce(sum(total_amount) FILTER (after = 0 AND status = 'completed'), 0) AS gross_sales_before,
    coalesce(sum(total_amount) FILTER (after = 1 AND status = 'completed'), 0) AS gross_sales_after,
    coalesce(sum(discount_amount) FILTER (after = 0 AND status = 'completed'), 0) AS discounts_before,
    coalesce(sum(discount_amount) FILTER (after = 1 AND status = 'completed'), 0) AS discounts_after
  FROM versions GROUP BY ALL
)
SELECT * FROM figures
WHERE orders_before != orders_after OR completed_orders_before != completed_orders_after
   OR gross_sales_before != gross_sales_after OR discounts_before != discounts_after
