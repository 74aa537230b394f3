-- First deliveries of the event stream with product and store attributes.
WITH f AS (SELECT DISTINCT ON (event_id) * FROM stream_events ORDER BY event_id, stream_offset),
p AS (
    SELECT product_id, regexp_replace(category, '^\s+|\s+$', '', 'g') AS product_category,
           regexp_replace(supplier_id, '^\s+|\s+$', '', 'g') AS supplier_id
    FROM products WHERE product_id IS NOT NULL
),
s AS (
    SELECT store_id, regexp_replace(city, '^\s+|\s+$', '', 'g') AS store_city,
           regexp_replace(region, '^\s+|\s+$', '', 'g') AS store_region
    FROM stores WHERE store_id IS NOT NULL
)
SELECT f.event_id, f.stream_offset, f.event_type, f.event_ts, f.arrival_ts, f.order_id, f.customer_id, f.store_id,
       f.product_id, f.quantity, f.unit_price, f.currency_code,
       CAST(timezone('UTC', f.event_ts) AS DATE) AS event_day,
       CASE WHEN f.event_type IN ('order_item_added', 'order_item_removed') THEN CAST(f.quantity * f.unit_price AS DECIMAL(25,2)) END AS line_value,
       p.product_category, p.supplier_id, s.store_city, s.store_region,
       p.product_id IS NOT NULL AS known_product,
       s.store_id IS NOT NULL AS known_store
FROM f LEFT JOIN p ON f.product_id = p.product_id LEFT JOIN s ON f.store_id = s.store_id
