-- Listings whose name contains "kettle" in any case.
SELECT product_id, product, category FROM products WHERE product ILIKE '%kettle%'
