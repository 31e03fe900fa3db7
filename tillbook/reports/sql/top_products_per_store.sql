-- uses: usable_sales
SELECT store_id,
    CAST(row_number() OVER (PARTITION BY store_id ORDER BY sum(value) DESC, product_id) AS INT)
        AS revenue_rank,
    product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS units_sold,
    CAST(sum(value) AS DECIMAL(31, 2)) AS gross_revenue,
    sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY store_id), 0) AS share_of_store
FROM usable_sales JOIN dim_product USING (product_id)
GROUP BY store_id, product_id, product_name, category
QUALIFY revenue_rank <= 10
