-- The earliest listing of every product.
SELECT product_id, product, category, base_price, supplier, timezone('UTC', updated_at) AS updated_at
FROM products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at, base_price, supplier) = 1
