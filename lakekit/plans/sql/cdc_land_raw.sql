-- Every non-tombstone record of the customers and products change topics.
SELECT topic, "partition", value FROM change_feed
WHERE topic IN ('shopdb.public.customers', 'shopdb.public.products') AND value IS NOT NULL
