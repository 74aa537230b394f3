-- Clean customers: distinct rows passing every rule, keys without conflicting rows, known parents.
WITH d AS (SELECT DISTINCT * FROM customers)
SELECT r.customer_id, r.first_name, r.last_name, r.email, r.phone, r.city, r.loyalty_tier, r.join_date, r.active_flag
FROM d r
WHERE NOT r.customer_id IS NULL
  AND NOT r.first_name IS NULL
  AND NOT r.last_name IS NULL
  AND NOT r.email IS NULL
  AND NOT r.loyalty_tier IS NULL
  AND NOT r.join_date IS NULL
  AND NOT r.active_flag IS NULL
  AND NOT coalesce(r.loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold'), false)
  AND NOT coalesce(strpos(r.email, '@') < 2, false)
  AND NOT coalesce(length(rtrim(r.customer_id, ' ')) > 20, false)
  AND NOT coalesce(length(rtrim(r.first_name, ' ')) > 100, false)
  AND NOT coalesce(length(rtrim(r.last_name, ' ')) > 100, false)
  AND NOT coalesce(length(rtrim(r.email, ' ')) > 255, false)
  AND NOT coalesce(length(rtrim(r.phone, ' ')) > 50, false)
  AND NOT coalesce(length(rtrim(r.city, ' ')) > 100, false)
  AND NOT coalesce(length(rtrim(r.loyalty_tier, ' ')) > 20, false)
  AND NOT (r.customer_id IS NULL OR r.customer_id IN (SELECT customer_id FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
