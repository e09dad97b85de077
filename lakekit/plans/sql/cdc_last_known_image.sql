-- Deletes discarded first, then the newest image per customer.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM change_feed
  WHERE topic = 'shopdb.public.customers' AND value IS NOT NULL
),
e AS (
  SELECT json_extract_string(value, '$.op') AS op,
         CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS ts_ms,
         CAST(json_extract(value, '$.source.lsn') AS BIGINT) AS lsn,
         coalesce(json_type(value, '$.after'), 'NULL') = 'NULL' AS after_is_null,
         CAST(json_extract(value, '$.after.id') AS BIGINT) AS after_id,
         CAST(json_extract(value, '$.before.id') AS BIGINT) AS before_id,
         json_extract_string(value, '$.after.first_name') AS first_name,
         json_extract_string(value, '$.after.last_name') AS last_name,
         json_extract_string(value, '$.after.email') AS email
  FROM r
)
SELECT after_id AS id, first_name, last_name, email, op AS last_op, ts_ms AS updated_at_ms
FROM e WHERE NOT after_is_null
QUALIFY row_number() OVER (PARTITION BY after_id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
