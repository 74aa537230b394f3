-- Changes with updated_at after the default high-water mark.
SELECT * FROM order_updates WHERE updated_at > TIMESTAMP '2026-09-03 00:00:00'
