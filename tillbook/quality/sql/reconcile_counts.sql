-- uses: loadable_products
SELECT *, expected_rows = actual_rows AS balanced
FROM (VALUES
    ('file_products_staged',
        (SELECT count(*) FROM loadable_products), (SELECT count(*) FROM stg_product)),
    ('staged_sales_referenced', (SELECT count(*) FROM stg_sales), (SELECT count(*) FROM stg_sales
        JOIN dim_store USING (store_id) JOIN dim_product USING (product_id))),
    ('facts_referenced', (SELECT count(*) FROM fact_sales), (SELECT count(*) FROM fact_sales
        JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)))
) checks(check_name, expected_rows, actual_rows)
