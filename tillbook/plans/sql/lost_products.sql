-- uses: loadable_products
SELECT * FROM loadable_products ANTI JOIN stg_product USING (product_id)
WHERE product_id IS NOT NULL
