-- Daily completed store sales beside the clean weather of that day.
WITH r AS (
    SELECT run_id, store_id, start_date, end_date, requested_at, http_status, error, body,
           json_extract(body, '$.daily') AS d
    FROM weather_responses
),
a AS (
    SELECT *,
           CAST(json_extract(d, '$.time') AS VARCHAR[]) AS t,
           CAST(json_extract(d, '$.temperature_2m_mean') AS DOUBLE[]) AS temp,
           CAST(json_extract(d, '$.precipitation_sum') AS DOUBLE[]) AS rain,
           CAST(json_extract(d, '$.relative_humidity_2m_mean') AS DOUBLE[]) AS hum,
           CAST(json_extract(d, '$.wind_speed_10m_max') AS DOUBLE[]) AS wind,
           CAST(json_extract(d, '$.weather_code') AS BIGINT[]) AS code
    FROM r
),
u AS (
    SELECT *,
           coalesce(body IS NOT NULL AND http_status = 200 AND error IS NULL AND len(t) > 0
                    AND len(temp) >= len(t) AND len(rain) >= len(t) AND len(hum) >= len(t)
                    AND len(wind) >= len(t) AND len(code) >= len(t), false) AS usable
    FROM a
),
runs AS (
    SELECT run_id, min(start_date) AS s, max(end_date) AS e, max(requested_at) AS requested, bool_and(usable) AS ok
    FROM u GROUP BY run_id
),
api AS (
    SELECT u.run_id, u.store_id, u.t[i] AS observed_date, u.temp[i] AS temperature_c, u.rain[i] AS rainfall_mm,
           u.hum[i] AS humidity_pct, u.wind[i] AS wind_speed_kmh, u.code[i] AS weather_code, 'open_meteo' AS source
    FROM u JOIN runs ON u.run_id = runs.run_id, range(1, len(u.t) + 1) g(i)
    WHERE runs.ok
),
fb AS (
    SELECT runs.run_id, f.store_id, f.observed_date,
           CAST(nullif(f.temperature_c, '') AS DOUBLE) AS temperature_c,
           CAST(nullif(f.rainfall_mm, '') AS DOUBLE) AS rainfall_mm,
           CAST(trunc(CAST(nullif(f.humidity_pct, '') AS DOUBLE)) AS DOUBLE) AS humidity_pct,
           CAST(nullif(f.wind_speed_kmh, '') AS DOUBLE) AS wind_speed_kmh,
           CAST(trunc(CAST(nullif(f.weather_code, '') AS DOUBLE)) AS BIGINT) AS weather_code,
           'dummy_fallback' AS source
    FROM runs JOIN weather_fallback f ON f.observed_date >= runs.s AND f.observed_date <= runs.e
    WHERE NOT runs.ok
),
candidates AS (SELECT * FROM api UNION ALL SELECT * FROM fb),
repeated AS (SELECT DISTINCT run_id FROM candidates GROUP BY run_id, store_id, observed_date HAVING count(*) > 1),
landed AS (SELECT * FROM candidates WHERE run_id NOT IN (SELECT run_id FROM repeated)),
ranked AS (
    SELECT l.*, CAST(l.observed_date AS DATE) AS day,
           row_number() OVER (PARTITION BY l.store_id, CAST(l.observed_date AS DATE) ORDER BY runs.requested DESC, l.run_id DESC) AS rn
    FROM landed l JOIN runs ON l.run_id = runs.run_id
),
clean AS (
    SELECT store_id, day AS observed_date, temperature_c, rainfall_mm, humidity_pct, wind_speed_kmh, weather_code, source, run_id
    FROM ranked WHERE rn = 1
),
sales AS (
    SELECT store_id, CAST(order_ts AS DATE) AS order_date,
           count(*) FILTER (WHERE status = 'completed') AS completed_orders,
           CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS gross_sales
    FROM retail_orders WHERE store_id IS NOT NULL
    GROUP BY store_id, CAST(order_ts AS DATE)
)
SELECT s.store_id, s.order_date, s.completed_orders, s.gross_sales,
       c.temperature_c, c.rainfall_mm, c.humidity_pct, c.weather_code
FROM sales s LEFT JOIN clean c ON c.store_id = s.store_id AND c.observed_date = s.order_date
