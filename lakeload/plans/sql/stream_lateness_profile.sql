-- Arrival delay of each event's first delivery, per UTC event day.
WITH f AS (
    SELECT DISTINCT ON (event_id) * FROM stream_events ORDER BY event_id, stream_offset
),
d AS (
    SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_day,
           CAST(trunc((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS delay
    FROM f
)
SELECT event_day, count(*) AS events,
       count(*) FILTER (WHERE delay > 600) AS late_10m,
       count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d,
       max(delay) AS max_delay_seconds
FROM d GROUP BY event_day
