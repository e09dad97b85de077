-- When each product was out of stock, and the orders lost meanwhile.
WITH parsed AS (
  SELECT CASE WHEN regexp_matches(substr(value, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
         nullif(regexp_extract(value, '^\S+ \S+ (\S+)\s+order_id=', 1), '') AS level,
         TRY_CAST(regexp_extract(value, 'order_id=(\d+)', 1) AS BIGINT) AS order_id,
         nullif(regexp_extract(value, 'event=([A-Za-z0-9_]*)', 1), '') AS event,
         nullif(regexp_extract(value, '(?s)message="(.*)"', 1), '') AS message
  FROM order_log
), sold AS (
  SELECT DISTINCT product_id, order_id, event, ts, amount
  FROM parsed JOIN (SELECT DISTINCT order_id, product_id, amount FROM purchases) USING (order_id) WHERE ts IS NOT NULL
), lost AS (
  SELECT o.product_id, o.order_id, o.amount, min(o.ts) AS ts, ended_at
  FROM (SELECT o.*, (SELECT min(s.ts) FROM sold s WHERE s.event = 'SHIPPED' AND s.product_id = o.product_id AND s.ts > o.ts) AS ended_at
        FROM sold o WHERE event = 'OUT_OF_STOCK') o GROUP BY ALL
)
SELECT product_id, min(ts) AS started_at, ended_at, count(*) AS lost_orders, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS lost_amount
FROM lost GROUP BY product_id, ended_at
