-- The product warehouse dimension: newest change per product, deletes applied.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM change_feed
  WHERE topic = 'shopdb.public.products' AND value IS NOT NULL
),
e AS (
  SELECT json_extract_string(value, '$.op') AS op,
         CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS ts_ms,
         CAST(json_extract(value, '$.source.lsn') AS BIGINT) AS lsn,
         coalesce(CAST(json_extract(value, '$.after.id') AS BIGINT), CAST(json_extract(value, '$.before.id') AS BIGINT)) AS id,
         json_extract_string(value, '$.after.name') AS name,
         CAST(json_extract(value, '$.after.weight') AS DOUBLE) AS weight
  FROM r
)
SELECT id AS product_id, name, weight, op AS last_op, make_timestamp(ts_ms * 1000) AS updated_at
FROM e
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
  AND op IS DISTINCT FROM 'd'
