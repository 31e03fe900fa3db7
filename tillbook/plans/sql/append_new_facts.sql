-- uses: staged_sale_faults
WITH valid AS (
    SELECT * EXCLUDE fault FROM staged_sale_faults
    SEMI JOIN dim_store USING (store_id) SEMI JOIN dim_product USING (product_id)
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1 AND fault IS NULL
)
SELECT * FROM fact_sales
UNION ALL SELECT * FROM valid ANTI JOIN fact_sales USING (transaction_id)
