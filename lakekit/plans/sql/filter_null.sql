-- Distinct orders without a customer.
SELECT DISTINCT order_id, product_id, amount FROM purchases WHERE customer_id IS NULL
