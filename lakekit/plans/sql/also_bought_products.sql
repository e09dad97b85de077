-- For each product, the ten others that most of its buyers also bought.
WITH bought AS (
  SELECT DISTINCT customer_id, product_id FROM purchases
  WHERE customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)
), pairs AS (
  SELECT x.product_id, y.product_id AS also_product_id, count(*) AS shared_buyers
  FROM bought x JOIN bought y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
  GROUP BY ALL
), ranked AS (
  SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, also_product_id) AS INT) AS rank, also_product_id, shared_buyers FROM pairs
)
SELECT * FROM ranked WHERE rank <= 10
