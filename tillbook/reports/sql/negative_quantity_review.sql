FROM fact_sales SELECT transaction_id, txn_date, store_id, product_id, quantity
WHERE flag_negative_quantity ORDER BY txn_date, transaction_id
