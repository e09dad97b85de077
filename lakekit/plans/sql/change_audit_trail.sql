-- Every value that changes to customers and products set, altered or removed.
WITH once AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM change_feed
  WHERE topic IN ('shopdb.public.customers', 'shopdb.public.products') AND value IS NOT NULL
), fields AS (
  SELECT *, unnest(['first_name', 'last_name', 'email', 'phone', 'name', 'weight']) AS field FROM once
)
SELECT split_part(topic, '.', 3) AS table_name, "partition", "offset",
       CAST(coalesce(json_extract(value, '$.after.id'), json_extract(value, '$.before.id')) AS BIGINT) AS row_id,
       json_extract_string(value, '$.op') AS op, make_timestamp(CAST(json_extract(value, '$.source.ts_ms') AS BIGINT) * 1000) AS changed_at,
       field, json_extract_string(value, '$.before.' || field) AS old_value, json_extract_string(value, '$.after.' || field) AS new_value
FROM fields WHERE old_value IS DISTINCT FROM new_value
