-- Each distinct order labelled by quantity.
SELECT order_id, quantity,
       CASE WHEN quantity = 1 THEN 'single' WHEN quantity <= 3 THEN 'small lot' ELSE 'large lot' END AS lot
FROM (SELECT DISTINCT order_id, quantity FROM purchases) o
