-- Sales total per category, orders joined to the catalogue only.
WITH o AS (SELECT DISTINCT order_id, product_id, amount FROM purchases),
l AS (
  SELECT product_id, category FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at, base_price, supplier) = 1
),
c AS (
  SELECT l.category, CAST(SUM(CAST(o.amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
  FROM o JOIN l ON o.product_id = l.product_id GROUP BY l.category
)
SELECT * FROM c ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
