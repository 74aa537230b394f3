-- Rows whose currency code is not PKR once trailing spaces are dropped.
SELECT 'retail_orders' AS table_name,
       CAST(count(*) FILTER (WHERE currency_code IS NOT NULL AND rtrim(currency_code, ' ') <> 'PKR') AS BIGINT) AS failure_count,
       coalesce(list_sort(list(DISTINCT currency_code) FILTER (WHERE currency_code IS NOT NULL AND rtrim(currency_code, ' ') <> 'PKR')), []::VARCHAR[]) AS bad_values
FROM retail_orders
UNION ALL
SELECT 'order_items' AS table_name,
       CAST(count(*) FILTER (WHERE currency_code IS NOT NULL AND rtrim(currency_code, ' ') <> 'PKR') AS BIGINT) AS failure_count,
       coalesce(list_sort(list(DISTINCT currency_code) FILTER (WHERE currency_code IS NOT NULL AND rtrim(currency_code, ' ') <> 'PKR')), []::VARCHAR[]) AS bad_values
FROM order_items
UNION ALL
SELECT 'payments' AS table_name,
       CAST(count(*) FILTER (WHERE currency_code IS NOT NULL AND rtrim(currency_code, ' ') <> 'PKR') AS BIGINT) AS failure_count,
       coalesce(list_sort(list(DISTINCT currency_code) FILTER (WHERE currency_code IS NOT NULL AND rtrim(currency_code, ' ') <> 'PKR')), []::VARCHAR[]) AS bad_values
FROM payments
