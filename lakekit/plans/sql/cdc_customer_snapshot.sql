-- The cleaned processing layer of customers.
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
), snap AS (
  SELECT coalesce(after_id, before_id) AS id, first_name, last_name, email, op AS last_op, ts_ms AS updated_at_ms
  FROM e
  QUALIFY row_number() OVER (PARTITION BY coalesce(after_id, before_id) ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
), clean AS (
  SELECT id,
         array_to_string(list_transform(string_split(trim(regexp_replace(first_name, '\s+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name,
         array_to_string(list_transform(string_split(trim(regexp_replace(last_name, '\s+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
         lower(regexp_replace(email, '\s+', '', 'g')) AS email,
         last_op, updated_at_ms
  FROM snap WHERE last_op IS DISTINCT FROM 'd'
)
SELECT * FROM clean
