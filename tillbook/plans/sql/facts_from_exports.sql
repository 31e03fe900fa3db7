-- uses: clean_sales, stores_from_exports, products_from_exports
-- The fact table of a run that starts from the raw exports.
SELECT * FROM clean_sales
SEMI JOIN stores_from_exports USING (store_id) SEMI JOIN products_from_exports USING (product_id)
QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
    AND txn_date IS NOT NULL AND length(transaction_id) <= 15
    AND (length(payment_method) > 20 OR length(channel) > 20 OR length(customer_type) > 20)
        IS NOT TRUE
