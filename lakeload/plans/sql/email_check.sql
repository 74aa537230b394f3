-- Customer rows whose email has no @ or starts with @.
SELECT customer_id, email FROM customers WHERE email IS NOT NULL AND strpos(email, '@') < 2
