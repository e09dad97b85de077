-- Per log file: its two-hour period (the one ending at the last two-hour boundary before arrival),
-- its lines, lines timed before that period, and the oldest line time.
WITH p AS (
  SELECT CASE WHEN regexp_matches(substr(value, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts,
         source_file, timezone('UTC', arrived_at) AS arrived_at
  FROM order_log
),
f AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(arrived_at) / 7200000000) AS BIGINT) * 7200000000)
            - INTERVAL 2 HOUR AS period_start
  FROM p
)
SELECT source_file, arrived_at, period_start, count(*) AS lines,
       count(*) FILTER (WHERE ts < period_start) AS late_lines, min(ts) AS oldest_line
FROM f GROUP BY source_file, arrived_at, period_start
