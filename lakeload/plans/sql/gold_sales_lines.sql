SELECT i.order_item_id, i.order_id, CAST(o.order_ts AS DATE) AS order_date, o.status, o.channel, o.promo_id, o.customer_id,
  c.loyalty_tier, o.store_id, s.region, i.product_id, p.category, p.supplier_id, i.quantity, i.line_total,
  i.quantity * p.cost_price AS line_cost, i.line_total - i.quantity * p.cost_price AS margin
FROM {silver_order_items} i
JOIN {silver_orders} o USING (order_id)
LEFT JOIN {silver_customers} c ON c.customer_id = o.customer_id
LEFT JOIN {silver_stores} s ON s.store_id = o.store_id
LEFT JOIN {silver_products} p ON p.product_id = i.product_id
