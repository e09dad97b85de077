-- How many of the customers who first ordered in a month order again in each later one.
WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INT) AS months_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
