SELECT *, orphan_store_rows + orphan_product_rows + repeated_transaction_ids = 0 AS keys_valid
FROM (SELECT
    (SELECT count(*) FROM dim_store) AS dim_store_rows,
    (SELECT count(*) FROM dim_product) AS dim_product_rows,
    (SELECT count(*) FROM fact_sales) AS fact_sales_rows,
    (SELECT count(*) FROM fact_sales ANTI JOIN dim_store USING (store_id)) AS orphan_store_rows,
    (SELECT count(*) FROM fact_sales ANTI JOIN dim_product USING (product_id))
        AS orphan_product_rows,
    (SELECT count(*) FROM (SELECT 1 FROM fact_sales GROUP BY transaction_id HAVING count(*) > 1))
        AS repeated_transaction_ids,
    (SELECT min(txn_date) FROM fact_sales) AS first_date,
    (SELECT max(txn_date) FROM fact_sales) AS last_date,
    (SELECT count(*) FROM fact_sales WHERE txn_date NOT BETWEEN '2025-06-01' AND '2025-10-31')
        AS rows_outside_window
)
