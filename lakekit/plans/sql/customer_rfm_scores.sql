-- Known customers with orders, scored 1 to 5 by the share of customers with a lower value (null is lowest).
WITH bought AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count,
         CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE customer_id IN (SELECT customer_id FROM shoppers)
  GROUP BY customer_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count NULLS FIRST) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_amount NULLS FIRST) - 1) // count(*) OVER () AS monetary_score
FROM bought
