-- First deliveries that keep the order-line rules.
SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM stream_events ORDER BY event_id, stream_offset)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND store_id IS NOT NULL AND currency_code IS NOT NULL
  AND rtrim(currency_code, ' ') = 'PKR'
  AND (event_type = 'checkout_completed'
    OR (event_type IN ('order_item_added', 'order_item_removed') AND product_id IS NOT NULL AND quantity > 0 AND unit_price >= 0))
