WITH orders AS (
  SELECT customer_id, CAST(date_trunc('week', order_ts) AS DATE) AS week, status, total_amount
  FROM retail_orders WHERE customer_id IS NOT NULL
), firsts AS (
  SELECT customer_id, min(week) AS cohort_week FROM orders GROUP BY customer_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, any_value(cohort_size) AS cohort_size,
  count(DISTINCT customer_id) AS active_customers, count(*) AS orders,
  coalesce(sum(total_amount) FILTER (status = 'completed'), 0) AS completed_spend
FROM orders JOIN firsts USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY 1, 2
