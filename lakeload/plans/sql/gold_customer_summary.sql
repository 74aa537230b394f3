-- Each ordering customer's orders, first and last order time and completed spend.
SELECT o.customer_id,
       EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) AS known,
       count(*) AS orders,
       min(o.order_ts) AS first_order_ts,
       max(o.order_ts) AS last_order_ts,
       CAST(coalesce(sum(o.total_amount) FILTER (WHERE o.status = 'completed'), 0) AS DECIMAL(24,2)) AS completed_spend
FROM retail_orders o
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id
