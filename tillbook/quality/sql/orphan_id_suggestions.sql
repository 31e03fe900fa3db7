-- uses: orphan_sales_rows
WITH orphans AS (
    SELECT key_column, key_value, count(*) AS sale_rows FROM orphan_sales_rows GROUP BY ALL
), listed AS (
    SELECT 'store_id' AS key_column, store_id AS id FROM dim_store
    UNION ALL SELECT 'product_id', product_id FROM dim_product
)
SELECT key_column, key_value, min(id) AS suggested_id, sale_rows
FROM orphans JOIN listed USING (key_column)
WHERE trim(regexp_replace(lower(key_value), '[\pZ\t-\r\x85]+', ' ', 'g'))
    = trim(regexp_replace(lower(id), '[\pZ\t-\r\x85]+', ' ', 'g'))
GROUP BY key_column, key_value, sale_rows HAVING count(*) = 1
