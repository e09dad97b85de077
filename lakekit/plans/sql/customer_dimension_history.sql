-- Every version of every customer with the period in which it was valid.
WITH e AS (
  SELECT DISTINCT json_extract_string(value, '$.op') AS op,
         CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS ts_ms,
         CAST(json_extract(value, '$.source.lsn') AS BIGINT) AS lsn,
         coalesce(CAST(json_extract(value, '$.after.id') AS BIGINT), CAST(json_extract(value, '$.before.id') AS BIGINT)) AS id,
         json_extract_string(value, '$.after.first_name') AS first_name,
         json_extract_string(value, '$.after.last_name') AS last_name,
         json_extract_string(value, '$.after.email') AS email
  FROM change_feed WHERE topic = 'shopdb.public.customers' AND value IS NOT NULL
), states AS (
  SELECT id, ts_ms, op = 'd' AS gone,
         array_to_string(list_transform(string_split(trim(regexp_replace(first_name, '\s+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name,
         array_to_string(list_transform(string_split(trim(regexp_replace(last_name, '\s+', ' ', 'g')), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
         lower(regexp_replace(email, '\s+', '', 'g')) AS email
  FROM e QUALIFY row_number() OVER (PARTITION BY id, ts_ms ORDER BY lsn DESC) = 1
), beside AS (
  SELECT *, CASE WHEN NOT gone THEN (first_name, last_name, email) END AS person,
         lag(CASE WHEN NOT gone THEN (first_name, last_name, email) END) OVER (PARTITION BY id ORDER BY ts_ms) AS before
  FROM states
), turns AS (
  SELECT * FROM beside WHERE person IS DISTINCT FROM before
), periods AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS ended FROM turns
)
SELECT id AS customer_id, first_name, last_name, email, make_timestamp(ts_ms * 1000) AS valid_from,
       make_timestamp(ended * 1000) AS valid_to, ended IS NULL AS is_current
FROM periods WHERE NOT gone
