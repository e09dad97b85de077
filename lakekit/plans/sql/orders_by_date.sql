-- Distinct orders by date (NULL first), then id.
SELECT DISTINCT * FROM purchases ORDER BY order_date NULLS FIRST, order_id
