-- Whole hundredths rounded down, then one more for the first lines by id.
WITH l AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.line_total, CAST(o.discount_amount * 100 AS HUGEINT) AS discount,
    CAST(i.line_total * 100 AS HUGEINT) AS line, sum(CAST(i.line_total * 100 AS HUGEINT)) OVER (PARTITION BY i.order_id) AS total,
    count(*) OVER (PARTITION BY i.order_id) AS n
  FROM {silver_order_items} i JOIN {silver_orders} o USING (order_id)
),
f AS (SELECT *, CASE WHEN total > 0 THEN discount * line // CAST(total AS HUGEINT) ELSE discount // n END AS low FROM l),
s AS (
  SELECT *, low + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY order_item_id)
    <= discount - sum(low) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS share FROM f
)
SELECT order_item_id, order_id, product_id, line_total, CAST(CAST(share AS DECIMAL(16,0)) / 100 AS DECIMAL(14,2)) AS discount_share,
  line_total - CAST(CAST(share AS DECIMAL(16,0)) / 100 AS DECIMAL(14,2)) AS net_total
FROM s
