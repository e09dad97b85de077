-- Each distinct order with its log line count and whether any line is an ERROR.
WITH p AS (
  SELECT CASE WHEN regexp_matches(substr(value, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
         nullif(regexp_extract(value, '^(\S+) (\S+) (\S+)\s+order_id=', 3), '') AS level,
         TRY_CAST(regexp_extract(value, 'order_id=(\d+)', 1) AS BIGINT) AS order_id,
         nullif(regexp_extract(value, 'event=([A-Za-z0-9_]*)', 1), '') AS event,
         nullif(regexp_extract(value, '(?s)message="(.*)"', 1), '') AS message,
         source_file, timezone('UTC', arrived_at) AS arrived_at
  FROM order_log
), s AS (
  SELECT order_id AS log_order_id, count(*) AS event_count, CAST(max(CASE WHEN level = 'ERROR' THEN 1 ELSE 0 END) AS INTEGER) AS had_error
FROM p WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT o.*, s.event_count, s.had_error
FROM (SELECT DISTINCT * FROM purchases) o LEFT JOIN s ON o.order_id = s.log_order_id
