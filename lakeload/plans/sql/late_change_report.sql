-- Changes whose updated_at is older than some earlier-committed change.
WITH c AS (SELECT DISTINCT ON (change_lsn) change_lsn, order_id, updated_at FROM order_updates ORDER BY change_lsn),
p AS (
    SELECT *, max(updated_at) OVER (ORDER BY change_lsn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_updated_at
    FROM c
)
SELECT change_lsn, order_id, updated_at, prior_max_updated_at,
       CAST((epoch_us(prior_max_updated_at) - epoch_us(updated_at)) // 1000000 AS BIGINT) AS lag_seconds
FROM p
WHERE prior_max_updated_at > updated_at
