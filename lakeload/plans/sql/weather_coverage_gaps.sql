-- Store-days of 2026-06-01..2026-08-31 missing from the weather sample.
WITH grid AS (
    SELECT s.store_id, CAST(d AS DATE) AS observed_date
    FROM (SELECT DISTINCT store_id FROM stores WHERE store_id IS NOT NULL) s,
         generate_series(DATE '2026-06-01', DATE '2026-08-31', INTERVAL 1 DAY) g(d)
)
SELECT g.store_id, g.observed_date
FROM grid g
WHERE NOT EXISTS (
    SELECT 1 FROM weather_fallback w
    WHERE w.store_id = g.store_id AND w.observed_date = strftime(g.observed_date, '%Y-%m-%d')
)
