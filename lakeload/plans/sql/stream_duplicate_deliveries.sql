-- Events delivered more than once, with delivery span and content check.
SELECT event_id, count(*) AS deliveries,
       min(stream_offset) AS first_offset, max(stream_offset) AS last_offset,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       count(DISTINCT (event_type, event_ts, order_id, customer_id, store_id, product_id, quantity, unit_price, currency_code)) = 1 AS same_content
FROM stream_events
GROUP BY event_id
HAVING count(*) >= 2
