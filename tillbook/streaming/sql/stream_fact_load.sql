-- uses: staged_sale_faults
WITH screened AS (
    SELECT transaction_id,
        CASE WHEN store_id IS NULL OR store_id NOT IN (SELECT store_id FROM dim_store)
                 THEN 'no_store'
             WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)
                 THEN 'no_product'
             WHEN fault IS NOT NULL THEN fault
             WHEN transaction_id IN (SELECT transaction_id FROM fact_sales) THEN 'already_in_model'
        END AS reason
    FROM staged_sale_faults
), outcomes AS (
    SELECT transaction_id, coalesce(reason, IF(
        row_number() OVER (PARTITION BY transaction_id, reason) = 1, 'loaded', 'repeated_id'))
        AS outcome
    FROM screened
)
SELECT outcome, count(*) AS row_count, count(DISTINCT transaction_id) AS transaction_ids
FROM outcomes GROUP BY outcome
