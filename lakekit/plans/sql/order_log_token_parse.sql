-- Level, order id and event by whitespace position.
WITH t AS (SELECT regexp_split_to_array(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+') AS tok FROM order_log)
SELECT nullif(tok[3], '') AS level,
       nullif(regexp_extract(tok[4], '^[^=]*=(.*)$', 1), '') AS order_id,
       nullif(regexp_extract(tok[5], '^[^=]*=(.*)$', 1), '') AS event
FROM t
