-- Product ids listed more than once.
SELECT product_id, count(*) AS n FROM products GROUP BY product_id HAVING count(*) > 1
