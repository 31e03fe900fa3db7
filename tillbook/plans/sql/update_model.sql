-- uses: upsert_dim_store, upsert_dim_product, build_dim_product, staged_sale_faults
WITH referenced AS (
    SELECT *,
        CASE WHEN store_id IS NULL OR store_id NOT IN (SELECT store_id FROM upsert_dim_store)
                 THEN 'no_store'
             WHEN product_id IS NULL
                 OR product_id NOT IN (SELECT product_id FROM upsert_dim_product)
                 THEN 'no_product' END AS unknown
    FROM staged_sale_faults
), outcomes AS (
    SELECT 'dim_store' AS table_name, change_type AS outcome FROM upsert_dim_store
    UNION ALL SELECT 'dim_store', CASE
        WHEN store_id IS NULL OR store_name IS NULL THEN 'missing_required'
        WHEN length(store_id) > 10 OR length(store_name) > 100 OR length(city) > 50
            OR length(region) > 50 THEN 'too_wide'
        WHEN count(*) OVER (PARTITION BY store_id) > 1 THEN 'repeated_id' END
    FROM (SELECT DISTINCT * FROM stg_store)
    UNION ALL SELECT 'dim_product', change_type FROM upsert_dim_product
    UNION ALL SELECT 'dim_product', 'missing_required' FROM stg_product WHERE product_id IS NULL
    UNION ALL SELECT 'dim_product', 'too_wide'
    FROM (SELECT product_id FROM stg_product EXCEPT SELECT product_id FROM build_dim_product)
    WHERE product_id IS NOT NULL
    UNION ALL SELECT 'fact_sales', coalesce(unknown, fault, CASE
        WHEN count_if(unknown IS NULL) OVER (PARTITION BY transaction_id) > 1 THEN 'repeated_id'
        WHEN transaction_id IN (SELECT transaction_id FROM fact_sales) THEN 'already_in_model'
        ELSE 'loaded' END)
    FROM referenced
)
SELECT *, count(*) AS row_count FROM outcomes WHERE outcome <> 'retained' GROUP BY ALL
