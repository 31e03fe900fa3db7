SELECT product_id, stock_on_hand, reorder_level, CAST(sum(quantity) AS BIGINT) AS units_sold,
    stock_on_hand - units_sold AS remaining_stock
FROM (SELECT DISTINCT * FROM stg_sales) JOIN dim_product USING (product_id)
WHERE quantity > 0 AND NOT flag_negative_quantity AND stock_on_hand > reorder_level
GROUP BY product_id, stock_on_hand, reorder_level HAVING remaining_stock <= reorder_level
