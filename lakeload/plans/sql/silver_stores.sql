-- Stores with trimmed text, coordinates and opening date; rows with a value that does not convert are left out.
SELECT store_id, store_name, city, region, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
  CAST(opened_date AS DATE) AS opened_date, manager_name
FROM (SELECT trim(COLUMNS(*)) FROM stores)
WHERE (latitude IS NULL OR try_cast(latitude AS DOUBLE) IS NOT NULL)
  AND (longitude IS NULL OR try_cast(longitude AS DOUBLE) IS NOT NULL)
  AND (opened_date IS NULL OR (regexp_full_match(opened_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(opened_date AS DATE) IS NOT NULL))
