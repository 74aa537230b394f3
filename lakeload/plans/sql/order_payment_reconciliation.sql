-- Each order's total against the payments recorded as paid.
SELECT o.order_id, o.total_amount,
       CAST(coalesce(p.paid, 0) AS DECIMAL(24,2)) AS paid_amount,
       CAST(coalesce(p.n, 0) AS BIGINT) AS payment_rows,
       CAST(o.total_amount - coalesce(p.paid, 0) AS DECIMAL(25,2)) AS balance
FROM retail_orders o
LEFT JOIN (
    SELECT order_id, sum(amount) FILTER (WHERE payment_status = 'paid') AS paid, count(*) AS n
    FROM payments GROUP BY order_id
) p ON o.order_id = p.order_id
