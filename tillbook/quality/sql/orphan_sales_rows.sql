SELECT transaction_id, 'store_id' AS key_column, store_id AS key_value
FROM stg_sales ANTI JOIN dim_store USING (store_id)
UNION ALL SELECT transaction_id, 'product_id', product_id
FROM stg_sales ANTI JOIN dim_product USING (product_id)
