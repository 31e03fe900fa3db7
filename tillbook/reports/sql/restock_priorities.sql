WITH sold AS (
    SELECT product_id, supplier, stock_on_hand, reorder_level,
        CAST(coalesce(sum(quantity) FILTER (quantity > 0 AND NOT flag_negative_quantity), 0)
            AS BIGINT) AS units_sold
    FROM dim_product LEFT JOIN fact_sales USING (product_id)
    WHERE stock_on_hand <= reorder_level GROUP BY ALL
)
SELECT *,
    greatest(stock_on_hand, 0) * (SELECT count(DISTINCT txn_date) FROM fact_sales)
        / nullif(units_sold, 0) AS days_of_cover,
    row_number() OVER (ORDER BY
        (CAST(greatest(stock_on_hand, 0) AS HUGEINT) << 94) // nullif(units_sold, 0) NULLS LAST,
        units_sold DESC, product_id) AS priority
FROM sold
