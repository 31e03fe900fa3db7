-- uses: lost_products, build_dim_store, build_dim_product, staged_sale_faults
WITH restored AS (
    SELECT product_id, count(*) AS patch_rows,
        (length(product_id) > 10 OR length(max(product_name)) > 150 OR length(max(category)) > 50
            OR length(max(supplier)) > 100) IS NOT TRUE AS in_model
    FROM lost_products GROUP BY product_id
), facts AS (
    SELECT * FROM staged_sale_faults
    WHERE store_id IN (SELECT store_id FROM build_dim_store) AND product_id IN (
        SELECT product_id FROM build_dim_product
        UNION SELECT product_id FROM restored WHERE in_model)
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1 AND fault IS NULL
)
SELECT product_id, patch_rows, in_model, count(transaction_id) AS recovered_sales,
    CAST(coalesce(sum(quantity * CAST(unit_price AS DECIMAL(21, 2)))
        FILTER (NOT flag_negative_quantity), 0) AS DECIMAL(31, 2)) AS recovered_revenue
FROM restored LEFT JOIN facts USING (product_id)
GROUP BY ALL
