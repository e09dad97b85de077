-- Orders with a customer left-joined to every catalogue row.
WITH o AS (SELECT DISTINCT order_id, product_id FROM purchases WHERE customer_id IS NOT NULL)
SELECT o.order_id, o.product_id, p.category, p.supplier, p.base_price
FROM o LEFT JOIN products p ON o.product_id = p.product_id
