-- uses: usable_sales
WITH costed AS (
    SELECT *, quantity * CAST(unit_cost AS DECIMAL(21, 2)) AS cost
    FROM usable_sales JOIN dim_product USING (product_id)
)
SELECT supplier, count(*) AS transaction_count, CAST(sum(value) AS DECIMAL(31, 2)) AS gross_revenue,
    CAST(sum(IF(cost IS NULL, value, 0)) AS DECIMAL(31, 2)) AS uncosted_revenue,
    CAST(coalesce(sum(cost), 0) AS DECIMAL(31, 2)) AS cost_of_goods,
    CAST(coalesce(sum(value - cost), 0) AS DECIMAL(31, 2)) AS gross_margin,
    count(*) FILTER (unit_price < unit_cost) AS below_cost_sales
FROM costed GROUP BY supplier
