WITH counted AS (
    SELECT product_id, count(*) AS id_rows, count(DISTINCT [COLUMNS(* EXCLUDE product_id)])
    FROM stg_product WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, column_name, distinct_values, id_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (product_id, id_rows))
    INTO NAME column_name VALUE distinct_values)
WHERE distinct_values > 1
