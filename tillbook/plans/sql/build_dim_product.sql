SELECT * FROM (
    SELECT product_id, max(COLUMNS(* EXCLUDE product_id)) FROM stg_product GROUP BY product_id
)
WHERE length(product_id) <= 10
    AND (length(product_name) > 150 OR length(category) > 50 OR length(supplier) > 100) IS NOT TRUE
