-- Orders per product category and lifecycle outcome.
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
, per_order AS (
  SELECT order_id,
         max(CASE WHEN event = 'DELIVERED' THEN 1 ELSE 0 END) AS delivered,
         max(CASE WHEN event = 'PAYMENT_DECLINED' THEN 1 ELSE 0 END) AS declined,
         max(CASE WHEN event = 'OUT_OF_STOCK' THEN 1 ELSE 0 END) AS no_stock,
         max(CASE WHEN event = 'CANCELLED' THEN 1 ELSE 0 END) AS cancelled
  FROM p WHERE order_id IS NOT NULL GROUP BY order_id
),
o AS (SELECT DISTINCT order_id, product_id FROM purchases),
l AS (
  SELECT product_id, category FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at, base_price, supplier) = 1
),
cat AS (SELECT o.order_id, l.category FROM o LEFT JOIN l ON o.product_id = l.product_id)
SELECT cat.category,
       CASE WHEN delivered = 1 THEN 'delivered' WHEN declined = 1 THEN 'payment_declined'
            WHEN no_stock = 1 THEN 'out_of_stock' WHEN cancelled = 1 THEN 'cancelled' ELSE 'open' END AS outcome,
       count(*) AS orders
FROM per_order LEFT JOIN cat ON per_order.order_id = cat.order_id
GROUP BY ALL
ORDER BY category NULLS FIRST, outcome
