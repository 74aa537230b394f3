-- For each day with sales, all units from that day until the lead time has passed.
WITH suppliers_typed AS (SELECT trim(supplier_id) AS supplier_id, TRY_CAST(trim(lead_time_days) AS INT) AS lead_time_days FROM suppliers
  WHERE coalesce(lower(trim(active_flag)) IN ('true', 'false'), true)),
d AS (
  SELECT store_id, product_id, supplier_id, order_date, sum(quantity) AS units
  FROM {gold_sales_lines} WHERE status = 'completed' GROUP BY ALL
),
t AS (SELECT d.*, s.lead_time_days FROM d LEFT JOIN suppliers_typed s USING (supplier_id)),
p AS (
  SELECT a.store_id, a.product_id, a.order_date, sum(b.units) AS units
  FROM t a JOIN t b ON a.store_id IS NOT DISTINCT FROM b.store_id AND a.product_id = b.product_id
    AND b.order_date >= a.order_date AND b.order_date < a.order_date + a.lead_time_days
  WHERE a.lead_time_days >= 1 GROUP BY ALL
)
SELECT t.store_id, t.product_id, max(t.lead_time_days) AS lead_time_days, CAST(sum(t.units) AS BIGINT) AS units_sold,
  CAST(max(p.units) AS BIGINT) AS peak_units
FROM t LEFT JOIN p ON t.store_id IS NOT DISTINCT FROM p.store_id AND t.product_id = p.product_id AND t.order_date = p.order_date
GROUP BY t.store_id, t.product_id
