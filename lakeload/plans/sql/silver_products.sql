-- Products with trimmed text and exact prices; rows with a value that does not convert are left out.
SELECT product_id, product_name, category, supplier_id, CAST(cost_price AS DECIMAL(14, 2)) AS cost_price,
  CAST(list_price AS DECIMAL(14, 2)) AS list_price, currency_code, lower(active_flag) = 'true' AS active_flag
FROM (SELECT trim(COLUMNS(*)) FROM products)
WHERE coalesce(regexp_full_match(cost_price, '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})'), true)
  AND coalesce(regexp_full_match(list_price, '[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})'), true)
  AND coalesce(lower(active_flag) IN ('true', 'false'), true)
