-- The ten largest orders by amount.
SELECT CAST(row_number() OVER (ORDER BY amount DESC, order_id) AS INTEGER) AS rank, order_id, amount
FROM (SELECT DISTINCT order_id, amount FROM purchases WHERE amount IS NOT NULL) o
ORDER BY amount DESC, order_id LIMIT 10
