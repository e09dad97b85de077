-- Distinct orders with a missing customer replaced by -1.
SELECT order_id, coalesce(customer_id, -1) AS customer_id, product_id, quantity, amount, order_date
FROM (SELECT DISTINCT * FROM purchases) o
