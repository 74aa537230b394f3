-- Orders with the change feed upserted: latest committed change per order, else the base row.
WITH v AS (
    SELECT 0 AS has_change, NULL::BIGINT AS lsn, * FROM retail_orders
    UNION ALL BY NAME
    SELECT 1 AS has_change, change_lsn AS lsn, * EXCLUDE (change_lsn) FROM order_updates
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY has_change DESC, lsn DESC NULLS LAST) AS rn FROM v
)
SELECT order_id, customer_id, store_id, order_ts, updated_at, status, channel, promo_id,
       subtotal, discount_amount, tax_amount, total_amount, currency_code
FROM r WHERE rn = 1
