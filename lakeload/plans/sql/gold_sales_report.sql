WITH sold AS (
  SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month, lower(category) AS lower_category
  FROM {gold_sales_lines} WHERE status = 'completed'
), levels AS (
  SELECT 'region_category' AS level, month, region, lower_category AS category, order_id, customer_id, quantity, line_total, margin FROM sold
  UNION ALL SELECT 'region', month, region, NULL, order_id, customer_id, quantity, line_total, margin FROM sold
  UNION ALL SELECT 'category', month, NULL, lower_category, order_id, customer_id, quantity, line_total, margin FROM sold
  UNION ALL SELECT 'month', month, NULL, NULL, order_id, customer_id, quantity, line_total, margin FROM sold
)
SELECT level, month, region, category, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
  sum(quantity) AS units, sum(line_total) AS revenue, coalesce(sum(margin), 0) AS margin
FROM levels GROUP BY ALL
