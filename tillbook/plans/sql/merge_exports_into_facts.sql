-- uses: standard_sales
WITH winners AS (
    SELECT * EXCLUDE (file_id, line_no, received_at, is_blank, copies)
    FROM standard_sales
    SEMI JOIN dim_store USING (store_id) SEMI JOIN dim_product USING (product_id)
    WHERE file_id IS NOT NULL AND txn_date IS NOT NULL AND length(transaction_id) <= 15
        AND length(store_id) <= 10 AND length(product_id) <= 10
        AND (length(payment_method) > 20 OR length(channel) > 20 OR length(customer_type) > 20)
            IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT *, IF(transaction_id IN (SELECT transaction_id FROM fact_sales), 'replaced', 'inserted')
    AS change_type
FROM winners
UNION ALL SELECT *, 'retained' FROM fact_sales ANTI JOIN winners USING (transaction_id)
