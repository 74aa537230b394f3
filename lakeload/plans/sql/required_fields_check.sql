-- Missing daily fields and measure arrays shorter than the date array, per response body.
WITH b AS (
    SELECT run_id, store_id, json_extract(body, '$.daily') AS d FROM weather_responses WHERE body IS NOT NULL
),
k AS (
    SELECT run_id, store_id, d,
           coalesce(CASE WHEN json_type(d) = 'OBJECT' THEN json_keys(d) END, []::VARCHAR[]) AS keys,
           CASE WHEN json_type(d, '$.time') = 'ARRAY' THEN CAST(json_array_length(d, '$.time') AS INTEGER) ELSE 0 END AS days
    FROM b
),
f AS (
    SELECT run_id, store_id, days,
           list_sort(list_filter(['time', 'temperature_2m_mean', 'precipitation_sum', 'relative_humidity_2m_mean', 'wind_speed_10m_max', 'weather_code'],
                                 lambda x: NOT list_contains(keys, x))) AS missing_fields,
           list_sort(list_filter([
               CASE WHEN json_type(d, '$.temperature_2m_mean') = 'ARRAY' AND json_array_length(d, '$.temperature_2m_mean') < days THEN 'temperature_2m_mean' END,
               CASE WHEN json_type(d, '$.precipitation_sum') = 'ARRAY' AND json_array_length(d, '$.precipitation_sum') < days THEN 'precipitation_sum' END,
               CASE WHEN json_type(d, '$.relative_humidity_2m_mean') = 'ARRAY' AND json_array_length(d, '$.relative_humidity_2m_mean') < days THEN 'relative_humidity_2m_mean' END,
               CASE WHEN json_type(d, '$.wind_speed_10m_max') = 'ARRAY' AND json_array_length(d, '$.wind_speed_10m_max') < days THEN 'wind_speed_10m_max' END,
               CASE WHEN json_type(d, '$.weather_code') = 'ARRAY' AND json_array_length(d, '$.weather_code') < days THEN 'weather_code' END
           ], lambda x: x IS NOT NULL)) AS short_fields
    FROM k
)
SELECT run_id, store_id, missing_fields, short_fields, days,
       (len(missing_fields) = 0 AND len(short_fields) = 0 AND days > 0) AS passed
FROM f
