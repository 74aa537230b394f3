-- Version history per order: base row, then distinct changes in commit order.
WITH v AS (
    SELECT order_id, NULL::BIGINT AS change_lsn, status, total_amount, updated_at FROM retail_orders
    UNION ALL
    SELECT order_id, change_lsn, status, total_amount, updated_at
    FROM (SELECT DISTINCT ON (change_lsn) * FROM order_updates ORDER BY change_lsn)
)
SELECT order_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       change_lsn, status, total_amount,
       updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to,
       (row_number() OVER w = count(*) OVER (PARTITION BY order_id)) AS is_current
FROM v
WINDOW w AS (PARTITION BY order_id ORDER BY change_lsn ASC NULLS FIRST)
