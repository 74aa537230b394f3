-- Rows outside the allowed code sets, with distinct bad values.
SELECT 'customers' AS table_name, 'loyalty_tier' AS column_name,
       CAST(count(*) FILTER (WHERE loyalty_tier IS NOT NULL AND loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold')) AS BIGINT) AS failure_count,
       coalesce(list_sort(list(DISTINCT loyalty_tier) FILTER (WHERE loyalty_tier IS NOT NULL AND loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold'))), []::VARCHAR[]) AS bad_values
FROM customers
UNION ALL
SELECT 'retail_orders' AS table_name, 'status' AS column_name,
       CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled', 'returned')) AS BIGINT) AS failure_count,
       coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled', 'returned'))), []::VARCHAR[]) AS bad_values
FROM retail_orders
UNION ALL
SELECT 'retail_orders' AS table_name, 'channel' AS column_name,
       CAST(count(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('store', 'online')) AS BIGINT) AS failure_count,
       coalesce(list_sort(list(DISTINCT channel) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('store', 'online'))), []::VARCHAR[]) AS bad_values
FROM retail_orders
UNION ALL
SELECT 'payments' AS table_name, 'payment_method' AS column_name,
       CAST(count(*) FILTER (WHERE payment_method IS NOT NULL AND payment_method NOT IN ('cash', 'card', 'wallet', 'bank_transfer')) AS BIGINT) AS failure_count,
       coalesce(list_sort(list(DISTINCT payment_method) FILTER (WHERE payment_method IS NOT NULL AND payment_method NOT IN ('cash', 'card', 'wallet', 'bank_transfer'))), []::VARCHAR[]) AS bad_values
FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_status' AS column_name,
       CAST(count(*) FILTER (WHERE payment_status IS NOT NULL AND payment_status NOT IN ('paid', 'refunded', 'cancelled')) AS BIGINT) AS failure_count,
       coalesce(list_sort(list(DISTINCT payment_status) FILTER (WHERE payment_status IS NOT NULL AND payment_status NOT IN ('paid', 'refunded', 'cancelled'))), []::VARCHAR[]) AS bad_values
FROM payments
