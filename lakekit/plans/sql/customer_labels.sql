-- Upper-cased name and "name - city" per customer.
SELECT customer_id, upper(name) AS name_upper, trim(name) || ' - ' || city AS name_and_city
FROM shoppers ORDER BY customer_id
