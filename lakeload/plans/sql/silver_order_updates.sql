-- Clean order change feed: one row per change_lsn passing every order rule with a known customer.
WITH d AS (SELECT DISTINCT ON (change_lsn) * FROM order_updates ORDER BY change_lsn)
SELECT r.order_id, r.change_lsn, r.customer_id, r.store_id, r.order_ts, r.updated_at, r.status, r.channel, r.promo_id, r.subtotal, r.discount_amount, r.tax_amount, r.total_amount, r.currency_code
FROM d r
WHERE NOT r.change_lsn IS NULL
  AND NOT r.order_id IS NULL
  AND NOT r.customer_id IS NULL
  AND NOT r.store_id IS NULL
  AND NOT r.order_ts IS NULL
  AND NOT r.updated_at IS NULL
  AND NOT r.status IS NULL
  AND NOT r.channel IS NULL
  AND NOT r.subtotal IS NULL
  AND NOT r.discount_amount IS NULL
  AND NOT r.tax_amount IS NULL
  AND NOT r.total_amount IS NULL
  AND NOT r.currency_code IS NULL
  AND NOT coalesce(r.status NOT IN ('completed', 'cancelled', 'returned'), false)
  AND NOT coalesce(r.channel NOT IN ('store', 'online'), false)
  AND NOT coalesce(NOT (r.subtotal >= 0), false)
  AND NOT coalesce(NOT (r.discount_amount >= 0), false)
  AND NOT coalesce(NOT (r.tax_amount >= 0), false)
  AND NOT coalesce(NOT (r.total_amount >= 0), false)
  AND NOT coalesce(rtrim(r.currency_code, ' ') <> 'PKR', false)
  AND NOT coalesce(r.updated_at < r.order_ts, false)
  AND NOT coalesce(length(rtrim(r.order_id, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.customer_id, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.store_id, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.status, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.channel, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.promo_id, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.currency_code, ' ')) > 3, false)
  AND NOT (r.customer_id IS NOT NULL AND r.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
