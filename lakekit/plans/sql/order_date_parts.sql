-- Year, month and age in days against 2026-07-01.
SELECT order_id, order_date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(DATE '2026-07-01' - order_date AS INTEGER) AS age_days
FROM (SELECT DISTINCT order_id, order_date FROM purchases) o
