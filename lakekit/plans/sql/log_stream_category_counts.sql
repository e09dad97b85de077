-- Log events and errors per product category.
WITH p AS (
  SELECT CASE WHEN regexp_matches(substr(value, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
         nullif(regexp_extract(value, '^(\S+) (\S+) (\S+)\s+order_id=', 3), '') AS level,
         TRY_CAST(regexp_extract(value, 'order_id=(\d+)', 1) AS BIGINT) AS order_id,
         nullif(regexp_extract(value, 'event=([A-Za-z0-9_]*)', 1), '') AS event,
         nullif(regexp_extract(value, '(?s)message="(.*)"', 1), '') AS message,
         source_file, timezone('UTC', arrived_at) AS arrived_at
  FROM order_log
)
, o AS (SELECT DISTINCT order_id, customer_id, product_id FROM purchases),
l AS (
  SELECT product_id, category FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at, base_price, supplier) = 1
)
, cat AS (SELECT o.order_id, l.category FROM o LEFT JOIN l ON o.product_id = l.product_id)
SELECT cat.category, count(*) AS event_count, count(*) FILTER (WHERE p.level = 'ERROR') AS error_count
FROM p LEFT JOIN cat ON p.order_id = cat.order_id
GROUP BY cat.category
