-- Capture-to-broker lag per change topic and day of capture.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM change_feed WHERE value IS NOT NULL
),
l AS (
  SELECT topic,
         CAST(make_timestamp(TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) * 1000) AS DATE) AS day,
         epoch_ms("timestamp") - TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS lag_ms
  FROM r
)
SELECT topic, day, count(*) AS records, min(lag_ms) AS min_lag_ms,
       CAST(sum(lag_ms) AS DOUBLE) / count(*) AS avg_lag_ms, max(lag_ms) AS max_lag_ms
FROM l WHERE lag_ms IS NOT NULL
GROUP BY topic, day ORDER BY topic, day
