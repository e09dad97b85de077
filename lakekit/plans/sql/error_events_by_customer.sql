-- ERROR lines with their order's customer.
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
, o AS (SELECT DISTINCT order_id, customer_id FROM purchases)
SELECT p.order_id, p.event, coalesce(CAST(o.customer_id AS VARCHAR), '(sem cliente_id cadastrado)') AS customer
FROM p JOIN o ON p.order_id = o.order_id
WHERE p.level = 'ERROR'
