-- uses: staged_sale_faults, build_dim_store, build_dim_product
-- Each staged sale with the reason why a new model turns it away, or null.
WITH referenced AS (
    SELECT *, CASE WHEN store_id IS NULL OR store_id NOT IN (SELECT store_id FROM build_dim_store)
                       THEN 'no_store'
                   WHEN product_id IS NULL
                       OR product_id NOT IN (SELECT product_id FROM build_dim_product)
                       THEN 'no_product' END AS unknown
    FROM staged_sale_faults
)
SELECT * EXCLUDE (unknown, fault), coalesce(unknown, fault, CASE
    WHEN count_if(unknown IS NULL) OVER (PARTITION BY transaction_id) > 1 THEN 'repeated_id'
END) AS reason
FROM referenced
