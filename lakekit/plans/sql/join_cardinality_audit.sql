-- Row counts of the naive, deduplicated and inner joins of orders to the catalogue, counted directly.
WITH o AS (SELECT DISTINCT order_id, product_id FROM purchases WHERE customer_id IS NOT NULL),
l AS (
  SELECT product_id FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at, base_price, supplier) = 1
)
SELECT (SELECT count(*) FROM o) AS rows_before,
       (SELECT count(*) FROM o LEFT JOIN products p ON o.product_id = p.product_id) AS rows_naive,
       (SELECT count(*) FROM o LEFT JOIN l ON o.product_id = l.product_id) AS rows_deduped,
       (SELECT count(*) FROM o JOIN l ON o.product_id = l.product_id) AS rows_inner
