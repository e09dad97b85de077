-- Per city: orders delivered, and the times from placing to delivery that half and nine tenths do not exceed.
WITH parsed AS (
  -- Every log line parsed into its fields.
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
  SELECT ts, level, order_id, event, message, source_file, arrived_at FROM p
), created AS (
  SELECT order_id, min(ts) AS created FROM parsed WHERE event = 'CREATED' AND ts IS NOT NULL AND order_id IS NOT NULL GROUP BY order_id
), times AS (
  SELECT order_id, date_diff('second', min(created), min(ts)) AS seconds
  FROM parsed JOIN created USING (order_id)
  WHERE event = 'DELIVERED' AND ts >= created
  GROUP BY order_id
)
SELECT city, count(*) AS deliveries,
       quantile_disc(seconds, 0.5) / 60.0 AS median_minutes, quantile_disc(seconds, 0.9) / 60.0 AS p90_minutes
FROM times JOIN (SELECT DISTINCT order_id, customer_id FROM purchases) USING (order_id) JOIN shoppers USING (customer_id)
GROUP BY city
