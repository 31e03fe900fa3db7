SELECT * FROM stg_product WHERE product_id = 'PRD-000003'
