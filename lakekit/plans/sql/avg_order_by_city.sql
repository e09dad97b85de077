-- Average order value per city, orders joined to customers only.
WITH o AS (SELECT DISTINCT order_id, customer_id, amount FROM purchases)
SELECT s.city,
       CAST(SUM(CAST(o.amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(o.amount) AS avg_order_value
FROM o JOIN shoppers s ON o.customer_id = s.customer_id
GROUP BY s.city
ORDER BY avg_order_value DESC NULLS LAST, city NULLS FIRST
