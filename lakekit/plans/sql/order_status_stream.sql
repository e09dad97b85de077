-- Each order's latest event by the lines' own times.
WITH parsed AS (
  SELECT CASE WHEN regexp_matches(substr(value, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
         nullif(regexp_extract(value, '^\S+ \S+ (\S+)\s+order_id=', 1), '') AS level,
         TRY_CAST(regexp_extract(value, 'order_id=(\d+)', 1) AS BIGINT) AS order_id,
         nullif(regexp_extract(value, 'event=([A-Za-z0-9_]*)', 1), '') AS event,
         nullif(regexp_extract(value, '(?s)message="(.*)"', 1), '') AS message
  FROM order_log
)
SELECT order_id, arg_max(event, (ts, event)) AS status, max(ts) AS status_at, min(ts) AS first_seen_at
FROM parsed
WHERE ts IS NOT NULL AND level IS NOT NULL AND order_id IS NOT NULL AND event IS NOT NULL AND message IS NOT NULL
GROUP BY order_id
