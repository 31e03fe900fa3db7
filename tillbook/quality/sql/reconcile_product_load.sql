-- uses: loadable_products
WITH counted AS (
    SELECT product_id,
        (SELECT count(*) FROM loadable_products WHERE product_id = id.product_id) AS file_rows,
        (SELECT count(*) FROM stg_product WHERE product_id = id.product_id) AS staged_rows,
        (SELECT count(*) FROM loadable_products
            WHERE product_id = id.product_id AND stock_on_hand IS NULL) AS blank_stock_rows,
        (SELECT count(*) FROM stg_sales WHERE product_id = id.product_id) AS staged_sales
    FROM (SELECT product_id FROM loadable_products UNION SELECT product_id FROM stg_product) id
)
SELECT product_id, CASE WHEN staged_rows = 0 THEN 'not_staged' WHEN file_rows = 0 THEN 'not_in_file'
                        ELSE 'count_differs' END AS status, * EXCLUDE product_id
FROM counted WHERE file_rows <> staged_rows
