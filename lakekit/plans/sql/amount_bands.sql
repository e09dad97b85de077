-- Each distinct order labelled by amount.
SELECT order_id, amount,
       CASE WHEN amount < 200 THEN 'low' WHEN amount < 1000 THEN 'medium' ELSE 'high' END AS band
FROM (SELECT DISTINCT order_id, amount FROM purchases) o
