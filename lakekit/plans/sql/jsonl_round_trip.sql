-- The catalogue as read back.
SELECT product_id, product, category, base_price, supplier, timezone('UTC', updated_at) AS updated_at FROM products
