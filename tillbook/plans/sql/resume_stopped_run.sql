-- uses: facts_from_exports
SELECT 'stg_store' AS table_name, count(*) AS row_count FROM clean_stores
UNION ALL SELECT 'stg_product', count(*) FROM clean_inventory
UNION ALL SELECT 'stg_sales', count(*) FROM clean_sales
UNION ALL SELECT 'dim_store', count(*) FROM stores_from_exports
UNION ALL SELECT 'dim_product', count(*) FROM products_from_exports
UNION ALL SELECT 'fact_sales', count(*) FROM facts_from_exports
UNION ALL SELECT 'rejected_sales', count(*)
    FROM (FROM clean_sales EXCEPT ALL FROM facts_from_exports)
