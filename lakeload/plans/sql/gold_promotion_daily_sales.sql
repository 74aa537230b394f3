-- Daily sales per promotion, with whether the promotion is known and running that day.
WITH p AS (
    SELECT promo_id,
           CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(start_date) AS DATE) END AS s,
           CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(end_date) AS DATE) END AS e
    FROM promotions WHERE promo_id IS NOT NULL
),
sales AS (
    SELECT promo_id, CAST(order_ts AS DATE) AS order_date,
           count(*) AS orders,
           count(*) FILTER (WHERE status = 'completed') AS completed_orders,
           CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS gross_sales,
           CAST(coalesce(sum(discount_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS discounts
    FROM retail_orders WHERE promo_id IS NOT NULL
    GROUP BY promo_id, CAST(order_ts AS DATE)
)
SELECT s.*, p.promo_id IS NOT NULL AS known_promo, (s.order_date >= p.s AND s.order_date <= p.e) AS in_window
FROM sales s LEFT JOIN p ON s.promo_id = p.promo_id
