-- Order export rows with and without a customer.
SELECT count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS rows_without_customer,
       count(*) FILTER (WHERE customer_id IS NOT NULL) AS rows_with_customer
FROM purchases
