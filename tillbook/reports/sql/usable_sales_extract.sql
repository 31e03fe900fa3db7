-- uses: usable_sales
SELECT transaction_id, txn_date, store_id, store_name, city, region, product_id, product_name,
    category, channel, payment_method, customer_type, quantity, unit_price, value AS line_revenue
FROM usable_sales JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
