-- The city with the highest average order value.
WITH o AS (SELECT DISTINCT order_id, customer_id, amount FROM purchases),
c AS (
  SELECT s.city, CAST(SUM(CAST(o.amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(o.amount) AS value
  FROM o JOIN shoppers s ON o.customer_id = s.customer_id GROUP BY s.city
)
SELECT city, value FROM c WHERE city IS NOT NULL AND value IS NOT NULL ORDER BY value DESC, city LIMIT 1
