-- Paid orders without a shipping line within 45 minutes.
WITH parsed AS (
  SELECT CASE WHEN regexp_matches(substr(value, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
         nullif(regexp_extract(value, '^\S+ \S+ (\S+)\s+order_id=', 1), '') AS level,
         TRY_CAST(regexp_extract(value, 'order_id=(\d+)', 1) AS BIGINT) AS order_id,
         nullif(regexp_extract(value, 'event=([A-Za-z0-9_]*)', 1), '') AS event,
         nullif(regexp_extract(value, '(?s)message="(.*)"', 1), '') AS message
  FROM order_log
), lines AS (
  SELECT DISTINCT order_id, event, ts FROM parsed WHERE ts IS NOT NULL AND order_id IS NOT NULL
)
SELECT order_id, ts AS paid_at, customer_id, amount
FROM lines p LEFT JOIN (SELECT DISTINCT order_id, customer_id, amount FROM purchases) o USING (order_id)
WHERE event = 'PAYMENT_APPROVED' AND ts + INTERVAL 45 MINUTE < (SELECT max(ts) FROM lines)
  AND NOT EXISTS (SELECT 1 FROM lines s WHERE s.order_id = p.order_id AND s.event = 'SHIPPED' AND s.ts BETWEEN p.ts AND p.ts + INTERVAL 45 MINUTE)
