WITH cells AS (
    SELECT 'stg_store' AS table_name, 'store_id' AS key_column, *
    FROM (SELECT store_id AS row_key, * FROM stg_store)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
    UNION ALL SELECT 'stg_product', 'product_id', *
    FROM (SELECT product_id AS row_key, CAST(COLUMNS(*) AS VARCHAR) FROM stg_product)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
    UNION ALL SELECT 'stg_sales', 'transaction_id', *
    FROM (SELECT transaction_id AS row_key, CAST(COLUMNS(*) AS VARCHAR) FROM stg_sales)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
), breaches AS (
    SELECT *, 'not_null' AS rule_name FROM cells WHERE text IS NULL
        AND column_name IN ('store_id', 'store_name', 'product_id', 'transaction_id', 'txn_date')
    UNION ALL SELECT *, 'primary_key' FROM cells WHERE column_name = key_column AND text IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY table_name, text) > 1
    UNION ALL SELECT *, 'foreign_key' FROM cells ANTI JOIN stg_store ON text = store_id
        WHERE column_name = 'store_id' AND text IS NOT NULL
    UNION ALL SELECT *, 'foreign_key' FROM cells ANTI JOIN stg_product ON text = product_id
        WHERE column_name = 'product_id' AND text IS NOT NULL
    UNION ALL SELECT *, 'max_length' FROM cells WHERE length(text) > CASE
        WHEN column_name IN ('store_id', 'product_id') THEN 10
        WHEN column_name = 'transaction_id' THEN 15
        WHEN column_name IN ('payment_method', 'channel', 'customer_type') THEN 20
        WHEN column_name IN ('city', 'region', 'category') THEN 50
        WHEN column_name IN ('store_name', 'supplier') THEN 100
        WHEN column_name = 'product_name' THEN 150 END
)
SELECT table_name, row_key, rule_name, column_name, count(*) AS row_count
FROM breaches GROUP BY ALL
