-- Unenforced references between sources.
SELECT 'orders_unknown_store' AS check_name,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS failure_count,
       CAST(count(DISTINCT c.v) FILTER (WHERE p.k IS NULL) AS BIGINT) AS missing_values
FROM (SELECT store_id AS v FROM retail_orders WHERE store_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT store_id AS k FROM stores) p ON c.v = p.k
UNION ALL
SELECT 'orders_unknown_promo' AS check_name,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS failure_count,
       CAST(count(DISTINCT c.v) FILTER (WHERE p.k IS NULL) AS BIGINT) AS missing_values
FROM (SELECT promo_id AS v FROM retail_orders WHERE promo_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT promo_id AS k FROM promotions) p ON c.v = p.k
UNION ALL
SELECT 'items_unknown_product' AS check_name,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS failure_count,
       CAST(count(DISTINCT c.v) FILTER (WHERE p.k IS NULL) AS BIGINT) AS missing_values
FROM (SELECT product_id AS v FROM order_items WHERE product_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT product_id AS k FROM products) p ON c.v = p.k
UNION ALL
SELECT 'products_unknown_supplier' AS check_name,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS failure_count,
       CAST(count(DISTINCT c.v) FILTER (WHERE p.k IS NULL) AS BIGINT) AS missing_values
FROM (SELECT supplier_id AS v FROM products WHERE supplier_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT supplier_id AS k FROM suppliers) p ON c.v = p.k
UNION ALL
SELECT 'weather_unknown_store' AS check_name,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS failure_count,
       CAST(count(DISTINCT c.v) FILTER (WHERE p.k IS NULL) AS BIGINT) AS missing_values
FROM (SELECT store_id AS v FROM weather_fallback WHERE store_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT store_id AS k FROM stores) p ON c.v = p.k
