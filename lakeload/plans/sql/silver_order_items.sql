-- Clean order_items: distinct rows passing every rule, keys without conflicting rows, known parents.
WITH d AS (SELECT DISTINCT * FROM order_items)
SELECT r.order_item_id, r.order_id, r.product_id, r.quantity, r.unit_price, r.line_total, r.currency_code
FROM d r
WHERE NOT r.order_item_id IS NULL
  AND NOT r.order_id IS NULL
  AND NOT r.product_id IS NULL
  AND NOT r.quantity IS NULL
  AND NOT r.unit_price IS NULL
  AND NOT r.line_total IS NULL
  AND NOT r.currency_code IS NULL
  AND NOT coalesce(NOT (r.quantity > 0), false)
  AND NOT coalesce(NOT (r.unit_price >= 0), false)
  AND NOT coalesce(NOT (r.line_total >= 0), false)
  AND NOT coalesce(rtrim(r.currency_code, ' ') <> 'PKR', false)
  AND NOT coalesce(length(rtrim(r.order_item_id, ' ')) > 30, false)
  AND NOT coalesce(length(rtrim(r.order_id, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.product_id, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.currency_code, ' ')) > 3, false)
  AND NOT (r.order_item_id IS NULL OR r.order_item_id IN (SELECT order_item_id FROM d WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1))
  AND NOT (r.order_id IS NOT NULL AND r.order_id NOT IN (SELECT order_id FROM retail_orders WHERE order_id IS NOT NULL))
