-- Orders and distinct ordering customers per store and day.
SELECT store_id, CAST(order_ts AS DATE) AS order_date,
       count(*) AS orders,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers_estimate
FROM retail_orders
GROUP BY store_id, CAST(order_ts AS DATE)
