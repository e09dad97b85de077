-- Every distinct order with its category and customer name.
WITH o AS (SELECT DISTINCT order_id, customer_id, product_id FROM purchases),
l AS (
  SELECT product_id, category FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at, base_price, supplier) = 1
)
SELECT o.order_id, l.category, s.name
FROM o LEFT JOIN l ON o.product_id = l.product_id LEFT JOIN shoppers s ON o.customer_id = s.customer_id
