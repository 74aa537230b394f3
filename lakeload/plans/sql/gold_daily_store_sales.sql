-- Daily order counts and completed sales per store.
SELECT store_id, CAST(order_ts AS DATE) AS order_date,
       count(*) AS orders,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS gross_sales,
       CAST(coalesce(sum(discount_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS discounts
FROM retail_orders
GROUP BY store_id, CAST(order_ts AS DATE)
