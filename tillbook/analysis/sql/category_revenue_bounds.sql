WITH products AS (
    SELECT product_id, max(category) AS placeholder,
        coalesce(list(DISTINCT category) FILTER (category IS NOT NULL), [NULL]) AS categories,
        coalesce((SELECT sum(quantity * CAST(unit_price AS DECIMAL(21, 2))) FROM stg_sales sale
            WHERE sale.product_id = stg_product.product_id AND NOT flag_negative_quantity), 0)
            AS revenue
    FROM stg_product WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT category,
    CAST(sum(IF(len(categories) = 1, revenue, 0)) AS DECIMAL(31, 2)) AS certain_revenue,
    CAST(sum(IF(category IS NOT DISTINCT FROM placeholder, revenue, 0)) AS DECIMAL(31, 2))
        AS placeholder_revenue,
    CAST(sum(revenue) AS DECIMAL(31, 2)) AS possible_revenue,
    count(*) FILTER (len(categories) > 1) AS disputed_products
FROM (SELECT *, unnest(categories) AS category FROM products) GROUP BY category
