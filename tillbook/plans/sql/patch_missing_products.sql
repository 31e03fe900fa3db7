-- uses: lost_products
SELECT * FROM stg_product UNION ALL SELECT * FROM lost_products
