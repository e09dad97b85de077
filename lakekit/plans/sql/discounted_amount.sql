-- Amount less ten percent, exact decimal arithmetic rounded half away from zero.
SELECT order_id, amount, CAST(round(CAST(amount AS DECIMAL(18,2)) * 0.90, 2) AS DOUBLE) AS discounted
FROM (SELECT DISTINCT order_id, amount FROM purchases) o
