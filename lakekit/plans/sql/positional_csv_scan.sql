-- Order id and customer id as the text of the CSV fields.
SELECT CAST(order_id AS VARCHAR) AS key, CAST(customer_id AS VARCHAR) AS value FROM purchases
