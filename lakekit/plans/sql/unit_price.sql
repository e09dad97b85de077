-- Amount over quantity in integer cents, rounded half away from zero.
WITH o AS (SELECT DISTINCT order_id, amount, quantity FROM purchases),
c AS (SELECT order_id, quantity AS q, CAST(round(amount * 100) AS BIGINT) AS cents FROM o)
SELECT order_id,
       CASE WHEN cents IS NULL OR q IS NULL OR q = 0 THEN NULL
            ELSE CAST(sign(cents) * sign(q) * ((abs(cents) * 2 + abs(q)) // (2 * abs(q))) AS DOUBLE) / 100 END AS unit_price
FROM c
