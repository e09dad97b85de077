-- Order rows surplus to their order id.
SELECT count(*) - count(DISTINCT order_id) AS n FROM purchases
