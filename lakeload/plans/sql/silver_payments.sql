-- Clean payments: distinct rows passing every rule, keys without conflicting rows, known parents.
WITH d AS (SELECT DISTINCT * FROM payments)
SELECT r.payment_id, r.order_id, r.payment_ts, r.payment_method, r.payment_status, r.amount, r.currency_code
FROM d r
WHERE NOT r.payment_id IS NULL
  AND NOT r.order_id IS NULL
  AND NOT r.payment_ts IS NULL
  AND NOT r.payment_method IS NULL
  AND NOT r.payment_status IS NULL
  AND NOT r.amount IS NULL
  AND NOT r.currency_code IS NULL
  AND NOT coalesce(r.payment_method NOT IN ('cash', 'card', 'wallet', 'bank_transfer'), false)
  AND NOT coalesce(r.payment_status NOT IN ('paid', 'refunded', 'cancelled'), false)
  AND NOT coalesce(NOT (r.amount >= 0), false)
  AND NOT coalesce(rtrim(r.currency_code, ' ') <> 'PKR', false)
  AND NOT coalesce(length(rtrim(r.payment_id, ' ')) > 30, false)
  AND NOT coalesce(length(rtrim(r.order_id, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.payment_method, ' ')) > 30, false)
  AND NOT coalesce(length(rtrim(r.payment_status, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.currency_code, ' ')) > 3, false)
  AND NOT (r.payment_id IS NULL OR r.payment_id IN (SELECT payment_id FROM d WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1))
  AND NOT (r.order_id IS NOT NULL AND r.order_id NOT IN (SELECT order_id FROM retail_orders WHERE order_id IS NOT NULL))
