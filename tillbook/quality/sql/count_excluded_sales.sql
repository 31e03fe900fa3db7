-- A comparison with a null id is unknown, not false, unless the dimension is empty.
WITH checked AS (
    SELECT store_id = ANY (SELECT store_id FROM dim_store) AS store_known,
        product_id = ANY (SELECT product_id FROM dim_product) AS product_known
    FROM stg_sales
)
SELECT count(*) FILTER (NOT (store_known AND product_known)) AS excluded_sales_rows FROM checked
