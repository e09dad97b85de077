-- Every record of the customers and products change topics.
SELECT topic, "partition", "offset", value FROM change_feed
WHERE topic IN ('shopdb.public.customers', 'shopdb.public.products')
