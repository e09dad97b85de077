-- Order counts by category, region and segment.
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
SELECT 'category' AS dimension, category AS value, count(*) AS n FROM e GROUP BY category
UNION ALL SELECT 'region', region, count(*) FROM e GROUP BY region
UNION ALL SELECT 'segment', segment, count(*) FROM e GROUP BY segment
