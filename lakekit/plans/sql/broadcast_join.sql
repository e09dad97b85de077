-- Distinct orders joined to the earliest listing of their product.
WITH o AS (SELECT DISTINCT order_id, product_id FROM purchases),
l AS (
  SELECT product_id, category FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at, base_price, supplier) = 1
)
SELECT o.order_id, o.product_id, l.category FROM o JOIN l ON o.product_id = l.product_id
