-- uses: loadable_products, clean_inventory
WITH counts AS (
    SELECT count_no, product_id, max(product_name) AS product_name, max(category) AS category,
        max(supplier) AS supplier
    FROM (
        SELECT 1 AS count_no, * FROM dim_product UNION ALL SELECT 2, * FROM stg_product
        UNION ALL SELECT 3, * FROM loadable_products UNION ALL SELECT 4, * FROM clean_inventory
    )
    GROUP BY ALL
), openings AS (
    SELECT * FROM counts
    WHERE length(product_id) <= 10
        AND (length(product_name) > 150 OR length(category) > 50 OR length(supplier) > 100)
            IS NOT TRUE
    QUALIFY [product_name, category, supplier] IS DISTINCT FROM
        lag([product_name, category, supplier]) OVER (PARTITION BY product_id ORDER BY count_no)
)
SELECT product_id, CAST(row_number() OVER versions AS INT) AS version_no,
    product_name, category, supplier,
    count_no AS from_count, lead(count_no) OVER versions AS to_count
FROM openings
WINDOW versions AS (PARTITION BY product_id ORDER BY count_no)
