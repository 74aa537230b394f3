-- Child rows the declared foreign keys would reject.
SELECT 'orders_customer' AS relation, c.order_id AS child_key, c.customer_id AS reference
FROM retail_orders c
WHERE c.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'items_order' AS relation, c.order_item_id AS child_key, c.order_id AS reference
FROM order_items c
WHERE c.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM retail_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'payments_order' AS relation, c.payment_id AS child_key, c.order_id AS reference
FROM payments c
WHERE c.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM retail_orders p WHERE p.order_id = c.order_id)
