-- One row per date of every usable weather response.
WITH r AS (
    SELECT run_id, store_id,
           json_extract(body, '$.daily') AS d
    FROM weather_responses
    WHERE body IS NOT NULL AND http_status = 200 AND error IS NULL
),
a AS (
    SELECT run_id, store_id,
           CAST(json_extract(d, '$.time') AS VARCHAR[]) AS t,
           CAST(json_extract(d, '$.temperature_2m_mean') AS DOUBLE[]) AS temp,
           CAST(json_extract(d, '$.precipitation_sum') AS DOUBLE[]) AS rain,
           CAST(json_extract(d, '$.relative_humidity_2m_mean') AS DOUBLE[]) AS hum,
           CAST(json_extract(d, '$.wind_speed_10m_max') AS DOUBLE[]) AS wind,
           CAST(json_extract(d, '$.weather_code') AS BIGINT[]) AS code
    FROM r
),
u AS (
    SELECT * FROM a
    WHERE len(t) > 0 AND temp IS NOT NULL AND rain IS NOT NULL AND hum IS NOT NULL AND wind IS NOT NULL AND code IS NOT NULL
      AND len(temp) >= len(t) AND len(rain) >= len(t) AND len(hum) >= len(t) AND len(wind) >= len(t) AND len(code) >= len(t)
)
SELECT run_id, store_id, CAST(i - 1 AS INTEGER) AS day_index, t[i] AS observed_date,
       temp[i] AS temperature_c, rain[i] AS rainfall_mm, hum[i] AS humidity_pct, wind[i] AS wind_speed_kmh, code[i] AS weather_code
FROM u, range(1, len(t) + 1) g(i)
