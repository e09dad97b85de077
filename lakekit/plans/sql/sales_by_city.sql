-- Sales total, average order value and order count per city.
WITH o AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL),
l AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at, base_price, supplier) = 1
),
e AS (
  SELECT o.order_id, o.customer_id, s.name, s.city, s.region, s.segment, o.product_id, l.product, l.category,
         o.quantity, o.amount
  FROM o JOIN shoppers s ON o.customer_id = s.customer_id JOIN l ON o.product_id = l.product_id
)
SELECT city,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(amount) AS avg_order_value,
       COUNT(*) AS order_count
FROM e GROUP BY city
ORDER BY total_sales DESC NULLS LAST, city NULLS FIRST
